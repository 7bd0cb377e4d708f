"""Physical plans: no Cartesian products, no row-at-a-time Python, filters
reaching the scan, and a map-side limit for the per-region top rows."""

import contextlib
import io

import pytest

from plancast.plans import forecasting, landing, revenue, stores, targets
from plancast.sources.targets_table import TargetsTable, region_bucket_of


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


JOBS = {
    "revenue_outlook": forecasting.revenue_outlook,
    "forecast_holdout_accuracy": forecasting.forecast_holdout_accuracy,
    "rolling_origin_backtest": forecasting.rolling_origin_backtest,
    "host_forecast_accuracy": forecasting.host_forecast_accuracy,
    "actual_vs_target": revenue.actual_vs_target,
    "duplicate_sales_keys": revenue.duplicate_sales_keys,
    "store_map": stores.store_map,
    "store_monthly_allocation": stores.store_monthly_allocation,
    "region_share_totals": stores.region_share_totals,
    "edited_vs_seeded_targets": targets.edited_vs_seeded_targets,
    "forecast_vs_target": targets.forecast_vs_target,
    "region_outlook": targets.region_outlook,
    "landing_file_manifest": landing.landing_file_manifest,
    "csv_scan_landing": landing.csv_scan_landing,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_product_or_python_rows(spark, small, name):
    text = plan_text(JOBS[name](spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_region_filter_reaches_the_scan(spark, small):
    text = plan_text(revenue.region_revenue(spark, small, "North West"))
    assert "PushedFilters: [" in text and "EqualTo(region,North West)" in text


def test_top_rows_per_region_are_limited_before_the_shuffle(spark, small):
    text = plan_text(targets.next_targets(spark, small, 4))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_region_read_prunes_to_its_bucket(spark, small, tmp_path):
    table = TargetsTable(spark, str(tmp_path / "t"))
    table.replace_all(targets.tg.seed_rows(targets.tables.monthly_sales(spark, small)))
    text = plan_text(table.read("North West"))
    assert f"PartitionFilters: [isnotnull(region_bucket#" in text
    assert f"= {region_bucket_of('North West', table.buckets)})" in text


def test_columns_are_pruned_at_the_scan(spark, small):
    text = plan_text(revenue.region_revenue(spark, small))
    assert "ReadSchema: struct<region:string,gross_sale:decimal(18,2),sales_cost:decimal(18,2)>" in text


def _first_parent_operator(text: str, scan_marker: str, operators: tuple[str, ...]) -> str:
    """Walk up the physical plan tree from the first scan line holding
    ``scan_marker`` and return the first ancestor operator found."""
    lines = text.split("== Physical Plan ==")[1].splitlines()
    idx = next(i for i, line in enumerate(lines) if "FileScan" in line and scan_marker in line)
    depth = len(lines[idx]) - len(lines[idx].lstrip(" :|+-"))
    for line in reversed(lines[:idx]):
        d = len(line) - len(line.lstrip(" :|+-"))
        if d < depth:
            depth = d
            for op in operators:
                if op in line:
                    return op
    return ""


def test_store_table_is_aggregated_before_any_join_in_viewport(spark, small):
    text = plan_text(stores.region_viewport(spark, small))
    assert _first_parent_operator(text, "store_shares", ("HashAggregate", "Join")) == "HashAggregate"
