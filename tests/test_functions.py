import pytest
from pyspark.sql import functions as F

from shelfwise.functions.numeric import pct, ratio


@pytest.mark.parametrize("n,d,scale,want", [(201, 200, 2, 1.01), (41, 40, 2, 1.03), (-41, 40, 2, -1.03), (2, 3, 4, 0.6667), (1, 0, 2, None)])
def test_ratio_rounds_half_away_from_zero(spark, n, d, scale, want):
    got = spark.range(1).select(ratio(F.lit(n), F.lit(d), scale).alias("r")).first().r
    assert got == want


def test_pct(spark):
    assert spark.range(1).select(pct(F.lit(23), F.lit(40)).alias("p")).first().p == 57.5
    assert spark.range(1).select(pct(F.lit(2), F.lit(3)).alias("p")).first().p == 66.67


def test_seconds_between_ignores_the_session_zone(spark):
    from shelfwise.functions.dates import seconds_between

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")  # the clock changes in between
    try:
        row = spark.sql("SELECT timestamp_ntz'2025-03-30 00:00:00' AS a, timestamp_ntz'2025-03-31 00:30:00.5' AS b")
        got = row.select(seconds_between(F.col("a"), F.col("b")), seconds_between(F.col("b"), F.col("a")).cast("long")).first()
        assert (float(got[0]), got[1]) == (88200.5, -88200)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_all_white_space_is_trimmed(spark):
    from shelfwise.functions.text import clean_text

    assert spark.createDataFrame([("\t A b\n ",)], "s string").select(clean_text(F.col("s"))).first()[0] == "A b"
