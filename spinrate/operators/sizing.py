"""How many tasks a step gets whose rows need much more memory than their files suggest."""

from __future__ import annotations

# Such steps get a task for about so many rows, however many there are in all.
TASK_ROWS = 1_000_000


def tasks_for(rows: int | None) -> int:
    return max(1, -(-int(rows or 0) // TASK_ROWS))
