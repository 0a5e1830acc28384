"""Tests for the physical plan properties that keep queries fast at production scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag import configure
from gatelag.functions.frames import join_null_safe
from gatelag.operators import reports
from gatelag.queries import analysis, collection, dashboard, forecast, loading

QUERIES = [
    collection.classify_responses,
    collection.explode_records,
    collection.delay_revisions,
    collection.raw_field_profile,
    loading.infer_dimension_members,
    loading.resolve_foreign_keys,
    loading.check_constraints,
    loading.superseded_route_facts,
    dashboard.search_airlines,
    dashboard.filter_detail,
    dashboard.delay_heatmap,
    analysis.inbound_delay_context,
    forecast.feature_drift,
]


def get_executed_plan(df: DataFrame, run: bool = False) -> str:
    if run:
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def large(spark):
    """Return a session with thresholds lowered to simulate tables too large to broadcast."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.shuffle.partitions", "64")
    return session


@pytest.mark.parametrize("query", QUERIES)
def test_plan_avoids_python_udfs_nested_loop_joins_and_forced_broadcasts(
    large, small_dir, query
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|Broadcast",
        get_executed_plan(query(large, small_dir)),
    )


def test_pair_stats_prunes_columns_and_aggregates_before_join(large, small_dir):
    plan = get_executed_plan(dashboard.pair_stats(large, small_dir))
    assert "ReadSchema: struct<flight_id:bigint,total_delay:int>" in plan
    assert "PushedFilters: [IsNotNull(total_delay)" in plan
    assert re.search(
        r"HashAggregate\(keys=\[flight_id#\d+L\], functions=\[partial_count", plan
    )


def test_delay_detail_broadcasts_flights_not_facts(spark, small_dir):
    plan = get_executed_plan(dashboard.delay_detail(spark, small_dir))
    assert re.search(
        r"BroadcastHashJoin \[flight_id#\d+L\], \[flight_id#\d+L\], Inner, BuildRight",
        plan,
    )
    assert "Exchange hashpartitioning" not in plan


def heatmap_cells(spark, data_dir: str) -> DataFrame:
    return reports.delay_heatmap(dashboard.filter_pairs(spark, data_dir))


@pytest.mark.parametrize(
    "query", [heatmap_cells, dashboard.delay_kpis, dashboard.filter_options]
)
def test_reports_scan_fact_table_once(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir), run=True)
    assert len(re.findall(r"FileScan parquet \[flight_id#\d+L,total_delay", plan)) == 1


def test_filtered_facts_are_not_shuffled(spark, small_dir):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        dashboard.filter_detail(spark, small_dir)
    )


def test_constraint_checks_scan_fact_table_once_per_key(spark, small_dir):
    plan = get_executed_plan(loading.check_constraints(spark, small_dir), run=True)
    assert len(re.findall(r"FileScan parquet .*flight_delays", plan)) == 2


def test_filters_do_not_repeat_json_parsing(spark, small_dir):
    assert (
        get_executed_plan(loading.resolve_foreign_keys(spark, small_dir)).count(
            "from_json("
        )
        == 1
    )


def test_null_safe_join_to_aggregate_splits_skewed_partition(large):
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 5000)
    skewed_df = large.range(0, 60_000, numPartitions=8).select(
        key.alias("key"), F.md5(F.col("id").cast("string"))
    )
    assert "skew=true" in get_executed_plan(
        join_null_safe(skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"),
        run=True,
    )
