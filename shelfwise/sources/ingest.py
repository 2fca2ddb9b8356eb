"""Ingestion of the raw exports into clean tables.

Each job reads with the declared schema, removes delivery copies, sets invalid
rows aside in a quarantine table with the reason, and writes the clean table.
Rerunning a job on the same input leaves the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_text, trim_white
from shelfwise.plans.common import distinct_loans
from shelfwise.sources.storage import fresh_dir
from shelfwise.sources.tables import Tables, report
from shelfwise.sources.writes import replace_table

LOAN_COLUMNS = [
    "loan_id", "member_id", "book_id", "start_date", "end_date", "recorded_at",
    "loan_day", "start_year", "duration_days",
]


def loan_problem() -> F.Column:
    """Why a loan is invalid, or NULL when it is valid."""
    return (
        F.when(F.col("start_date").isNull(), F.lit("null start_date"))
        .when(F.col("end_date") < F.col("start_date"), F.lit("end_date before start_date"))
    )


def clean_loans(loans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct loans into (clean rows with derived columns, quarantined rows)."""
    marked = distinct_loans(loans).withColumn("problem", loan_problem())
    clean = marked.where(F.col("problem").isNull()).withColumns(
        {
            "loan_day": F.to_date("start_date"),
            "start_year": F.year("start_date"),
            "duration_days": F.datediff(F.to_date("end_date"), F.to_date("start_date")),
        }
    ).select(*LOAN_COLUMNS)
    quarantine = marked.where(F.col("problem").isNotNull())
    return clean, quarantine


@report
def load_loans(t: Tables, target: str | None = None) -> DataFrame:
    """Write clean loans partitioned by ``start_year`` and their quarantine under ``target``."""
    target = target or fresh_dir(t.spark, "load_loans")
    clean, quarantine = clean_loans(t.loans)
    replace_table(quarantine, os.path.join(target, "loans_quarantine"))
    return replace_table(clean, os.path.join(target, "loans"), ["start_year"]).select(*LOAN_COLUMNS)


LOAD_LOANS_SQL = """
SELECT DISTINCT loan_id, member_id, book_id, start_date, end_date, recorded_at,
       CAST(start_date AS DATE) AS loan_day, CAST(year(start_date) AS INTEGER) AS start_year,
       CAST(date_diff('day', CAST(start_date AS DATE), CAST(end_date AS DATE)) AS INTEGER) AS duration_days
FROM loans
WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
"""


def clean_authors(authors: DataFrame) -> DataFrame:
    return authors.select("author_id", clean_text(F.col("author_name")).alias("author_name"))


def clean_books(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Books with clean text, their author's name and ``published_year`` 0 read as unknown."""
    listed = clean_authors(authors).withColumn("author_known", F.lit(True))
    clean = books.select(
        "book_id",
        clean_text(F.col("title")).alias("title"),
        "author_id",
        "available",
        F.when(F.col("published_year") != 0, F.col("published_year")).alias("published_year"),
    )
    return clean.join(listed, "author_id", "left").select(
        "book_id", "title", "author_id", "author_name", F.coalesce("author_known", F.lit(False)).alias("author_known"),
        "available", "published_year",
    )


@report
def load_catalog(t: Tables, target: str | None = None) -> DataFrame:
    """Write clean authors and books under ``target``, plus the books whose author is unknown.

    Returns the clean books.
    """
    target = target or fresh_dir(t.spark, "load_catalog")
    replace_table(clean_authors(t.authors), os.path.join(target, "authors"))
    out = replace_table(clean_books(t.books, t.authors), os.path.join(target, "books"))
    unknown = out.where(F.col("author_id").isNotNull() & ~F.col("author_known"))
    replace_table(unknown.select("book_id", "title", "author_id"), os.path.join(target, "books_unknown_author"))
    return out


LOAD_CATALOG_SQL = """
SELECT b.book_id, nfc_normalize(trim(b.title)) AS title, b.author_id,
       nfc_normalize(trim(a.author_name)) AS author_name, a.author_id IS NOT NULL AS author_known,
       b.available, CASE WHEN b.published_year <> 0 THEN b.published_year END AS published_year
FROM books b LEFT JOIN authors a ON a.author_id = b.author_id
"""


@report
def load_members(t: Tables, target: str | None = None) -> DataFrame:
    """Write clean members under ``target``: trimmed NFC names, trimmed lower-case e-mails."""
    target = target or fresh_dir(t.spark, "load_members")
    members = t.members.select(
        "member_id",
        clean_text(F.col("member_name")).alias("member_name"),
        F.lower(trim_white(F.col("email"))).alias("email"),
        "category",
        "joined_on",
    )
    return replace_table(members, os.path.join(target, "members"))


LOAD_MEMBERS_SQL = """
SELECT member_id, nfc_normalize(trim(member_name)) AS member_name, lower(trim(email)) AS email,
       category, joined_on
FROM members
"""


_STATE = "hwm timestamp_ntz, stage string"


def _read_state(spark, path: str):
    from shelfwise.sources.writes import exists

    if not exists(spark, path):
        return None
    return spark.read.schema(_STATE).parquet(path).first()


def _write_state(spark, path: str, hwm, stage: str | None = None) -> None:
    spark.createDataFrame([(hwm, stage)], _STATE).coalesce(1).write.mode("overwrite").parquet(path)


def _apply_stage(spark, stage: str, table: str, quarantine: str) -> None:
    """Bring the rows staged by a run into both tables; doing so again changes nothing."""
    spark.read.parquet(os.path.join(stage, "quarantine")).write.mode("overwrite").parquet(quarantine)
    (
        spark.read.parquet(os.path.join(stage, "loans"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("start_year")
        .parquet(table)
    )


@report
def incremental_loans_load(t: Tables, target: str | None = None, upto=None) -> DataFrame:
    """Load loans recorded after the stored high-water mark and upsert them by ``loan_id``.

    Only the ``start_year`` partitions the new rows touch are rewritten, from a
    staged copy; the stage is recorded before the rewrite and the new high-water
    mark only after it, so a stopped run is finished or repeated by the next run
    without losing or doubling rows. ``upto`` (optional) caps ``recorded_at`` of
    this run, to load a backlog in slices. The table ends equal to the
    ``load_loans`` output once all rows are loaded.
    """
    from shelfwise.functions.dates import as_timestamp, ts
    from shelfwise.sources.writes import exists

    spark = t.spark
    target = target or fresh_dir(spark, "loans_incremental")
    table = os.path.join(target, "loans")
    quarantine_path = os.path.join(target, "loans_quarantine")
    state_path = os.path.join(target, "_state")
    state = _read_state(spark, state_path)
    if state is not None and state.stage:
        _apply_stage(spark, state.stage, table, quarantine_path)
        _write_state(spark, state_path, state.hwm)
    hwm = state.hwm if state is not None else None

    new = t.loans
    if hwm is not None:
        new = new.where(F.col("recorded_at") > ts(hwm))
    if upto is not None:
        new = new.where(F.col("recorded_at") <= ts(as_timestamp(upto)))
    top = new.agg(F.max("recorded_at").alias("m")).first().m
    if top is not None:
        clean, quarantine = clean_loans(new)
        run = fresh_dir(spark, "loans_incremental_stage")
        # Start years are calendar years, a handful per run: safe to bring to the driver.
        years = [r.start_year for r in clean.select("start_year").distinct().collect()]
        merged = clean
        if exists(spark, table) and years:
            current = spark.read.parquet(table).where(F.col("start_year").isin(years)).select(*LOAN_COLUMNS)
            merged = current.unionByName(clean).dropDuplicates(["loan_id"])
        merged.write.parquet(os.path.join(run, "loans"))
        q_new = quarantine
        if exists(spark, quarantine_path):
            q_new = spark.read.parquet(quarantine_path).unionByName(quarantine).dropDuplicates(["loan_id"])
        q_new.write.parquet(os.path.join(run, "quarantine"))
        _write_state(spark, state_path, hwm, run)
        _apply_stage(spark, run, table, quarantine_path)
        _write_state(spark, state_path, top)
    if not exists(spark, table):
        return spark.createDataFrame([], clean_loans(t.loans.limit(0))[0].schema)
    return spark.read.parquet(table).select(*LOAN_COLUMNS)


INCREMENTAL_LOANS_LOAD_SQL = LOAD_LOANS_SQL
