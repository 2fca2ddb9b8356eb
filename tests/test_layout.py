"""The loans layout spreads a busy member and prunes by year."""

import datetime as dt
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from shelfwise.sources import Tables
from shelfwise.sources.layout import loans_per_key, read_layout, write_loans_layout


def test_a_busy_member_is_spread_over_all_buckets(spark, sf001, scratch):
    loans = Tables.load(spark, sf001).loans
    write_loans_layout(loans, "loans_spread", f"{scratch}/loans", buckets=4)
    laid = read_layout(spark, "loans_spread")
    busiest = loans.groupBy("member_id").count().orderBy(F.desc("count")).first().member_id
    files = laid.where(F.col("member_id") == busiest).groupBy(F.input_file_name().alias("file")).count().collect()
    buckets = Counter()
    for r in files:
        buckets[re.search(r"_(\d{5})\.", os.path.basename(r.file)).group(1)] += r["count"]
    assert len(buckets) == 4 and max(buckets.values()) < 0.5 * sum(buckets.values())
    assert laid.select("loan_id").distinct().count() == laid.count() == loans.select("loan_id").distinct().count()


def test_a_date_range_reads_its_years_and_counts_need_no_exchange(spark, sf001, scratch):
    write_loans_layout(Tables.load(spark, sf001).loans, "loans_pruned", f"{scratch}/loans", buckets=4)
    part = read_layout(spark, "loans_pruned", dt.date(2021, 3, 1), dt.date(2022, 1, 1))
    plan = loans_per_key(part, "member_id")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*start_year", plan)
    assert plan.count("Exchange hashpartitioning") == 1  # only the slices of busy members
