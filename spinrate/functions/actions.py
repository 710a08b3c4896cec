"""Normalisation of the raw ``action`` field of listening events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinrate.schema import ACTIONS

# Characters treated as white space around an action: space, tab, newline,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def normalized_action(action: Column | str = "action") -> Column:
    """The action with surrounding white space removed and in lower case."""
    action = F.col(action) if isinstance(action, str) else action
    return F.lower(F.trim(action, F.lit(WHITESPACE)))


def is_counted_action(action: Column | str = "action") -> Column:
    """True for the five actions that feed a counter; NULL actions are false."""
    return F.coalesce(normalized_action(action).isin(*ACTIONS), F.lit(False))
