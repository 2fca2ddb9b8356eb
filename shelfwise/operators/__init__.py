"""Reusable DataFrame operators built from Spark's own."""

from shelfwise.operators.calendar import fill_calendar, month_calendar
from shelfwise.operators.ranking import rank_within, top_k_per_group
from shelfwise.operators.strings import ordered_concat
from shelfwise.operators.trend import period_change

__all__ = [
    "fill_calendar",
    "month_calendar",
    "ordered_concat",
    "period_change",
    "rank_within",
    "top_k_per_group",
]
