"""Physical-plan properties the reports rely on at scale."""

from __future__ import annotations

import re

import pytest

from accesslens.plans import batch


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield {
            name: executed_plan(getattr(batch, name)(spark, sf001))
            for name in ("product_ranking", "hourly_counts", "status_matrix_fixed", "error_bursts", "hot_urls")
        }
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name", ["product_ranking", "hourly_counts", "status_matrix_fixed", "error_bursts", "hot_urls"])
def test_no_python_and_only_the_line_text_is_read(plans, name):
    plan = plans[name]
    assert "Python" not in plan
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize("name", ["hourly_counts", "status_matrix_fixed", "hot_urls"])
def test_timestamp_is_parsed_once_per_line(plans, name):
    assert len(re.findall(r"gettimestamp\(", plans[name])) == 1


def test_product_filter_is_not_evaluated_at_the_scan(plans):
    plan = plans["product_ranking"]
    assert "Contains(regexp_extract" not in plan
    assert len(re.findall(r"regexp_extract\(value", plan)) == 1


def test_reports_aggregate_map_side_before_one_shuffle(plans):
    for name in ("hourly_counts", "status_matrix_fixed", "hot_urls", "error_bursts"):
        plan = plans[name]
        assert "partial_" in plan
        assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
