"""Predictive scores from borrowing history, trained with Spark MLlib."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, ts
from shelfwise.plans.common import distinct_loans
from shelfwise.sources.tables import Tables, report

FEATURES = ["days_since_last", "loans_90", "loans_180", "loans_365", "tenure_days", "is_institution"]


def member_features(t: Tables, cutoff: dt.date, horizon_days: int | None = None) -> DataFrame:
    """Per member of members: activity features from loans begun before ``cutoff``,
    and, with ``horizon_days``, ``churned`` = no loan in the ``horizon_days`` after it.

    Loans are aggregated per member before the join, one row per member.
    """
    c = F.lit(cutoff)
    loans = distinct_loans(
        t.loans.where(F.col("member_id").isNotNull() & F.col("start_date").isNotNull()).select(
            "loan_id", "member_id", "start_date"
        )
    ).withColumn("day", F.to_date("start_date"))
    past = loans.where(F.col("start_date") < ts(cutoff))
    age = F.datediff(c, F.col("day"))
    agg = past.groupBy("member_id").agg(
        F.max("day").alias("_last"),
        F.min("day").alias("_first"),
        F.count(F.when(age <= 90, 1)).alias("loans_90"),
        F.count(F.when(age <= 180, 1)).alias("loans_180"),
        F.count(F.when(age <= 365, 1)).alias("loans_365"),
    )
    out = t.members.select("member_id", "category").join(agg, "member_id", "left").select(
        "member_id",
        F.coalesce(F.datediff(c, "_last"), F.lit(3650)).cast("double").alias("days_since_last"),
        F.coalesce("loans_90", F.lit(0)).cast("double").alias("loans_90"),
        F.coalesce("loans_180", F.lit(0)).cast("double").alias("loans_180"),
        F.coalesce("loans_365", F.lit(0)).cast("double").alias("loans_365"),
        F.coalesce(F.datediff(c, "_first"), F.lit(0)).cast("double").alias("tenure_days"),
        (F.col("category") == "institution").cast("double").alias("is_institution"),
    )
    if horizon_days is not None:
        end = cutoff + dt.timedelta(days=horizon_days)
        future = loans.where((F.col("start_date") >= ts(cutoff)) & (F.col("start_date") < ts(end)))
        active = future.select("member_id").distinct().withColumn("_active", F.lit(1))
        out = out.join(active, "member_id", "left").withColumn(
            "churned", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0)
        ).drop("_active")
    return out


def fit_churn_model(train: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="churned", maxIter=50, regParam=0.01)
    return assembler, lr.fit(assembler.transform(train))


@report
def member_churn_model(t: Tables, as_of: dt.date | str = "2026-02-01", horizon_days: int = 180) -> DataFrame:
    """Each member's probability of not borrowing in the ``horizon_days`` after ``as_of``.

    A logistic regression is trained on the members' state ``horizon_days`` before
    ``as_of``, labelled by whether they borrowed in the window that followed, and
    applied to their state at ``as_of``.
    """
    as_of = as_date(as_of)
    train = member_features(t, as_of - dt.timedelta(days=horizon_days), horizon_days)
    assembler, model = fit_churn_model(train)
    scored = model.transform(assembler.transform(member_features(t, as_of)))
    return scored.select(
        "member_id", "days_since_last", "loans_180",
        F.element_at(vector_to_array(F.col("probability")), 2).alias("churn_probability"),
    )
