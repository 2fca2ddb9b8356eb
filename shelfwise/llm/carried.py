"""Columns that an operator hands through, whatever their names."""

from __future__ import annotations

import functools
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def carry(docs: DataFrame, columns: list[str], work: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    """The result of ``work``, which gets ``docs`` with a copy of each of ``columns`` under a neutral
    name, and these names; in the result they have their own names again.

    A carried column with the name of a column that ``work`` adds gives way to it.
    """
    names = {f"_carried_{i}": c for i, c in enumerate(columns)}
    out = work(docs.select("*", *[F.col(f"`{c}`").alias(n) for n, c in names.items()]), list(names))
    added = [c for c in out.columns if c not in names]
    taken = {c.lower() for c in added}
    return out.select(*[F.col(n).alias(c) for n, c in names.items() if c.lower() not in taken], *added)


def carries_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let the ``columns`` of an operator, whose first argument holds them, have any names."""
    signature = inspect.signature(operator)

    @functools.wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        given = signature.bind(*args, **kwargs).arguments
        rows = next(iter(given))
        return carry(given.pop(rows), given.pop("columns"), lambda docs, names: operator(**{rows: docs, "columns": names}, **given))

    return run
