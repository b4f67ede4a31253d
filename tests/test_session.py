"""Reading session settings the jobs depend on."""

from __future__ import annotations

import pytest

from tillroll.session import broadcast_limit, run_dir, shared_dir


@pytest.mark.parametrize(
    "text, expected",
    [("10485760b", 10 * 2**20), ("10MB", 10 * 2**20), ("64k", 64 * 2**10), ("1g", 2**30), ("-1", -1)],
)
def test_broadcast_limit_reads_sizes(spark, text, expected):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", text)
    try:
        assert broadcast_limit(spark) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b
    assert a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))
