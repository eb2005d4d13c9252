"""Physical-plan checks: batch jobs run without Python evaluation, read only
the columns they use, push filters into the scan, and prune partitions."""

import pytest

from tidemark.plans import enrichment, grouping, ingest, joins, surveillance, windows
from tidemark.sources.files import CHANNEL_DIM_SCHEMA, read_day_partitions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    surveillance.self_trade_alert,
    surveillance.self_trade_windowed,
    surveillance.daily_self_trade_report,
    surveillance.self_trade_account_ranking,
    surveillance.quick_round_trips,
    windows.tumble_sum,
    windows.volume_window_carry,
    windows.late_order_audit,
    windows.idname_window_tag,
    windows.match_report_window_volume,
    ingest.json_ingest,
    ingest.csv_ingest,
    ingest.rating_ingest,
    ingest.goods_rating_summary,
    joins.order_confirm_join,
    joins.changelog_inserts,
    joins.order_confirm_window_pairs,
    joins.order_confirm_cogroup,
    joins.fill_ratio_by_account,
    joins.self_trade_running,
    joins.order_dedup,
    grouping.group_collect,
    grouping.nested_totals,
    grouping.merge_count_maps,
    enrichment.channel_daily_views,
    enrichment.channel_lookup_enrich,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_python_in_batch_plans(spark, data_dir, fn):
    plan = _plan(fn(spark, data_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_read_only_used_columns(spark, data_dir):
    plan = _plan(surveillance.self_trade_alert(spark, data_dir))
    assert "ReadSchema: struct<msg_offset:bigint,value:string>" in plan
    tumble = _plan(windows.tumble_sum(spark, data_dir))
    assert "ReadSchema: struct<msg_offset:bigint,sec_code:string,order_price:bigint,ts_long:bigint>" in tumble
    assert "IsNotNull(ts_long)" in tumble


def test_partition_filters_reach_the_scan(spark, data_dir, tmp_path):
    folder = str(tmp_path / "dim")
    spark.read.parquet(f"{data_dir}/channel_dim.parquet").write.partitionBy("dt").parquet(folder)
    df = read_day_partitions(spark, folder, CHANNEL_DIM_SCHEMA, "2026-03-02", "2026-03-06")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(dt" in plan and "2026-03-02" in plan
    assert df.where("dt < '2026-03-02'").count() == 0 and df.count() > 0
