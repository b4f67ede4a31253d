"""Results do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll import jobs
from tillroll.functions.calendar import month_start, order_day, seconds_between
from tillroll.streaming.jobs import instant_as_wall_clock, wall_clock_as_instant

ZONES = ["UTC", "America/New_York", "Asia/Kolkata", "America/Sao_Paulo"]


@pytest.fixture
def in_zone(spark):
    original = spark.conf.get("spark.sql.session.timeZone")

    def use(zone: str) -> None:
        spark.conf.set("spark.sql.session.timeZone", zone)

    yield use
    spark.conf.set("spark.sql.session.timeZone", original)


def test_clock_arithmetic_inside_a_daylight_saving_gap(spark, in_zone):
    # 02:24 on 2025-03-09 does not exist in New York; zone-less times keep it.
    df = spark.createDataFrame(
        [(dt.datetime(2025, 3, 9, 0, 0, 0), dt.datetime(2025, 3, 9, 2, 24, 11))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    for zone in ZONES:
        in_zone(zone)
        row = df.select(
            seconds_between("a", "b").alias("s"),
            instant_as_wall_clock(wall_clock_as_instant("b")).alias("back"),
            order_day("b").alias("day"),
            month_start("b").alias("month"),
        ).first()
        assert row["s"] == 2 * 3600 + 24 * 60 + 11, zone
        assert row["back"] == dt.datetime(2025, 3, 9, 2, 24, 11), zone
        assert (row["day"], row["month"]) == (dt.date(2025, 3, 9), dt.date(2025, 3, 1)), zone


@pytest.mark.parametrize(
    "job",
    [jobs.orders_with_registration, jobs.revenue_by_hour, jobs.monthly_trends, jobs.days_to_first_purchase],
)
def test_jobs_agree_across_zones(spark, sf001, in_zone, job):
    results = []
    for zone in ZONES[:3]:
        in_zone(zone)
        results.append(sorted(map(tuple, job(spark, sf001).collect()), key=str))
    assert results[0] == results[1] == results[2]
