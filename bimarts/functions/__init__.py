"""Column expressions shared by the marts (age bands, exact rates, week and month keys)."""

from bimarts.functions.columns import (
    AGE_BANDS,
    OVERALL_LABEL,
    age_group,
    day_of,
    end_of_day,
    exact_rate,
    minutes_between,
    month_start,
    ntz,
    rolling_window_start,
    status_filter,
    status_is,
    week_offset,
    week_start,
)

__all__ = [
    "AGE_BANDS",
    "OVERALL_LABEL",
    "age_group",
    "day_of",
    "end_of_day",
    "exact_rate",
    "minutes_between",
    "month_start",
    "ntz",
    "rolling_window_start",
    "status_filter",
    "status_is",
    "week_offset",
    "week_start",
]
