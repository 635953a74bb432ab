"""Physical-plan properties the jobs rely on at scale."""

import re

from shoplake.plans import catalog, events, purchases, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_receive_time_range_reaches_the_parquet_scan(spark, medium):
    plan = _plan(events.scan_parquet(spark, medium))
    assert "PushedFilters: [IsNotNull(received_ts), GreaterThanOrEqual(received_ts" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<event_id:bigint" in scan
    for unused in ("page_url", "props", "user_agent", "device_id"):
        assert unused not in scan


def test_first_copies_are_limited_before_the_shuffle(spark, medium):
    plan = _plan(events.agg_grouped(spark, medium))
    assert "WindowGroupLimit [event_id" in plan and ", Partial" in plan


def test_top_k_per_group_is_limited_before_the_shuffle(spark, medium):
    plan = _plan(purchases.topk_per_group(spark, medium))
    assert re.search(r"WindowGroupLimit \[category_id#\d+\].*, 5, Partial", plan)


def test_star_dimensions_are_broadcast(spark, medium):
    plan = _plan(star.join_star_revenue(spark, medium))
    assert plan.count("BroadcastExchange") >= 3
    assert "EqualTo(r_name,ASIA)" in plan


def test_account_neighbours_never_order_a_whole_account(spark, medium):
    plan = _plan(events.window_offset(spark, medium))
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert windows
    for partition_keys, order in windows:
        # Per-account windows run within one day, or over the per-day summary.
        if "account_id" in partition_keys:
            assert "_bucket" in partition_keys or order.startswith("_bucket")


def test_broadcast_only_under_the_size_limit(spark):
    from shoplake.operators.keys import bounded_broadcast
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        under = _plan(big.join(bounded_broadcast(small, max_rows=10), "k"))
        over = _plan(big.join(bounded_broadcast(small, max_rows=5), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastExchange" in under
    assert "BroadcastExchange" not in over


def test_paragraphs_are_split_where_the_documents_are_read(spark, medium):
    plan = _plan(catalog.udf_table(spark, medium))
    assert "ArrowEvalPythonUDTF" in plan and "Exchange" not in plan
