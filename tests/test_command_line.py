"""The command line runs jobs by name over a folder of shop tables."""

from __future__ import annotations

import os

from tillroll.__main__ import main


def test_runs_a_report_by_name(spark, sf001, capsys):
    main(["top_products_by_revenue", sf001, "--rows", "3"])
    out = capsys.readouterr().out
    assert "product_id" in out and "revenue" in out


def test_runs_a_writing_job_into_a_folder(spark, sf001, scratch, capsys):
    target = f"{scratch}/cli-dedupe"
    main(["dedupe_purchases", sf001, "--out", target, "--rows", "1"])
    assert os.path.isdir(target)
    assert "order_id" in capsys.readouterr().out


def test_report_prints_the_three_standard_reports(spark, sf001, scratch, capsys):
    main(["report", sf001, "--out", f"{scratch}/cli-suite"])
    out = capsys.readouterr().out
    assert "== top_customers" in out and "== sales_by_category" in out and "== monthly_trends" in out
