"""Column-level helpers: exact ratios, dates and calendar names, text keys."""

from shelfwise.functions.numeric import pct, ratio

__all__ = ["pct", "ratio"]
