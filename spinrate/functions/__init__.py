"""Column expressions used inside the operators: all native Spark functions."""

from spinrate.functions.dates import (
    age_days_at_most,
    days_before,
    end_of_utc_day_plus,
    utc_date,
    utc_hour_start,
)
from spinrate.functions.evidence import weighted_sum
from spinrate.functions.wilson import wilson_lower_bound
from spinrate.functions.actions import normalized_action

__all__ = [
    "age_days_at_most",
    "days_before",
    "end_of_utc_day_plus",
    "normalized_action",
    "utc_date",
    "utc_hour_start",
    "weighted_sum",
    "wilson_lower_bound",
]
