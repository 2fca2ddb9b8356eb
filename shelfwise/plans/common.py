"""Steps shared by many reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import in_year


def distinct_loans(loans: DataFrame) -> DataFrame:
    """Loans with copies removed: rows equal in ``loan_id`` are the same loan.

    Only the columns the caller goes on to use are shuffled, since Spark prunes
    the others before the de-duplicating aggregate.
    """
    return loans.dropDuplicates(["loan_id"])


def loans_of_year(loans: DataFrame, year: int) -> DataFrame:
    """Distinct loans begun in ``year`` with ``year`` and ``month`` columns.

    The year is tested as a half-open range, so Parquet skips row groups outside it
    and a layout partitioned by ``start_year`` is pruned.
    """
    cond = in_year(F.col("start_date"), year)
    if "start_year" in loans.columns:
        cond = cond & (F.col("start_year") == year)
    return (
        distinct_loans(loans.where(cond))
        .withColumn("year", F.year("start_date"))
        .withColumn("month", F.month("start_date"))
    )


def with_category(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Add the ``category`` of each row's ``member_id``; 'unknown' for a null or unlisted one.

    Meant for rows already aggregated per member.
    """
    found = rows.join(members.select("member_id", "category"), "member_id", "left")
    return found.withColumn("category", F.coalesce("category", F.lit("unknown")))
