"""Scalability tests for physical query plans and skewed-key handling."""

from __future__ import annotations

import re
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import BASE_TIME, time_at, make_event, make_events_df
from tests.comparing import assert_frames_equal, run_reference_sql, collect_records
from touchtrail import runtime
from touchtrail.functions.times import MINUTE, timestamp_literal
from touchtrail.operators import ordered
from touchtrail.operators.joins import null_safe_semi_join, materialize_distinct_keys
from touchtrail.operators.outlines import summarize_journeys, with_later_conversions
from touchtrail.operators.session_variants import group_sessions_by_timestamp
from touchtrail.operators.sessions import (
    TOUCH_COLUMNS,
    build_sessions,
    sessionize_events,
    label_events,
)
from touchtrail.plans.catalog import discover_plans
from touchtrail.runtime import materialize, make_unique_path, get_shared_folder
from touchtrail.schemas import SESSIONS_SCHEMA
from touchtrail.settings import DEFAULT_SETTINGS
from touchtrail.warehouse.layers import FeedLayers
from touchtrail.warehouse.lookups import lookup_keys
from touchtrail.warehouse.store import SESSION_TABLE, Warehouse


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def layers(spark, sample_feeds) -> FeedLayers:
    return FeedLayers(spark, sample_feeds, DEFAULT_SETTINGS)


def test_session_scan_prunes_columns_and_pushes_down_retention_filter(layers, plan_of):
    plan = plan_of(layers.sessions("first_touch_medium"), "formatted")
    columns = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    )
    assert columns == {
        "event_id",
        "anonymous_id",
        "user_id",
        "event_timestamp",
        "utm_medium",
    }
    assert "GreaterThanOrEqual(event_timestamp,2024-02-26T00:00)" in plan


def test_events_are_preaggregated_before_any_shuffle_or_window(layers, plan_of):
    operators = re.findall(
        r"- (Exchange|Window|HashAggregate)\b", plan_of(layers.sessions())
    )[::-1]
    assert operators[:5] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "Window",
    ]
    assert operators.count("Exchange") == 2


def test_superseded_records_are_dropped_before_shuffle(layers, plan_of):
    pre_shuffle_plan = plan_of(layers.impressions()).partition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


@pytest.mark.parametrize(
    "name", ["campaign_touchpoints", "conversion_sessions", "audience_overlap_approx"]
)
def test_plans_use_only_equi_joins(spark, sample_feeds, plan_of, name):
    assert not re.search(
        "NestedLoop|Cartesian", plan_of(discover_plans()[name](spark, sample_feeds))
    )


def test_non_broadcast_key_set_allows_aqe_skew_join(spark, plan_of):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    isolated_spark = spark.newSession()
    for name, value in skew_conf.items():
        isolated_spark.conf.set(name, value)
    ids_df = isolated_spark.range(50_000, numPartitions=8)
    skewed_df = ids_df.select(
        F.greatest("id", F.lit(45_000)).alias("key"), F.xxhash64("id").alias("payload")
    )
    matched_df = null_safe_semi_join(
        skewed_df, materialize_distinct_keys(skewed_df.select("key"), most_broadcast=0)
    )
    assert len(matched_df.collect()) == 50_000
    assert "skew=true" in plan_of(matched_df)


def test_stored_sessions_support_bloom_filter_pruning(spark, tmp_path, plan_of):
    # Parquet writes a Bloom filter only when ID cardinality is too high for a dictionary, which also allows pruning.
    columns = {
        field.name: F.lit(None).cast(field.dataType) for field in SESSIONS_SCHEMA
    }
    columns |= {
        "visitor_id": F.hex(F.xxhash64("id")),
        "session_start": timestamp_literal(BASE_TIME),
    }
    table = Warehouse(spark, tmp_path).table(SESSION_TABLE)
    stored_sessions = table.overwrite(spark.range(50_000).withColumns(columns))
    matched_df = lookup_keys(
        stored_sessions,
        "visitor_id",
        stored_sessions.rows.select("visitor_id").limit(3),
    )
    assert "PushedFilters: [In(visitor_id" in plan_of(matched_df, "formatted")
    probe = f"parquet_bloom_probe('{table.path}/data/*/*/*.parquet', 'visitor_id', 'nobody')"
    assert (
        duckdb.sql(f"SELECT avg(bloom_filter_excludes::INT) FROM {probe}").fetchall()[
            0
        ][0]
        > 0.9
    )


@pytest.mark.parametrize(
    "name",
    [
        "processed_sessions",
        "touchpoint_pairs",
        "sessionized_events",
        "sessions_literal_grain",
        "sessions_login_stitched",
        "ad_frequency_response",
        "ad_click_view_credit",
        "ad_click_arrivals",
        "cross_device_journeys",
        "last_campaign_touch",
        "spend_reconciliation",
    ],
)
def test_results_match_reference_sql_with_skewed_keys(
    spark, odd_feeds, many_chunks, name
):
    assert_frames_equal(
        discover_plans()[name](spark, odd_feeds), run_reference_sql(name, odd_feeds)
    )


@pytest.mark.parametrize("build", [build_sessions, label_events])
def test_events_are_scanned_only_twice_with_skewed_visitor(spark, many_chunks, build):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda cookie: rows_read.add(1) or cookie
    ).asNondeterministic()
    events_df = make_events_df(
        spark,
        [
            make_event(time_at(minutes=7 * n), "kiosk" if n % 3 else f"c{n % 30}")
            for n in range(300)
        ],
    )
    assert collect_records(
        build(
            events_df.withColumn("anonymous_id", count_reads_udf("anonymous_id")),
            DEFAULT_SETTINGS,
        )
    )
    assert rows_read.value == 2 * 300


def make_session_lookup_df(events_df: DataFrame) -> DataFrame:
    return group_sessions_by_timestamp(
        events_df,
        sessionize_events(events_df, DEFAULT_SETTINGS, TOUCH_COLUMNS).drop(
            "event_count"
        ),
        DEFAULT_SETTINGS,
    )


def test_timestamp_grouping_avoids_hash_aggregating_full_event_rows(spark, plan_of):
    plan = plan_of(
        make_session_lookup_df(
            make_events_df(
                spark, [make_event(time_at()), make_event(time_at(minutes=1))]
            )
        )
    )
    assert not re.search(r"HashAggregate.*(page_url|referrer_url)", plan)


@pytest.mark.parametrize(("size", "tasks"), [(110, 11), (330, 33)])
def test_timestamp_grouping_scales_partition_count_with_input_size(
    spark, monkeypatch, plan_of, size, tasks
):
    monkeypatch.setattr(runtime, "MAX_ROWS_PER_TASK", 10)
    grouped_df = make_session_lookup_df(
        make_events_df(
            spark, [make_event(time_at(minutes=n), f"c{n}") for n in range(size)]
        )
    )
    assert re.search(
        rf"hashpartitioning\(visitor_id#\d+, {tasks}\), REPARTITION_BY_NUM",
        plan_of(grouped_df),
    )


@pytest.mark.parametrize("copies", [2, 20])
def test_timestamp_grouping_counts_distinct_events_and_pages_under_skew(
    spark, many_chunks, copies
):
    same_group_events = [
        make_event(time_at(), page_url=page)
        for page in (None, None, "", "/a", "/a", "/b")
    ]
    separate_group_events = [
        make_event(time_at(), utm_source=source) for source in ("x", "y")
    ]
    rows = collect_records(
        make_session_lookup_df(
            make_events_df(spark, (same_group_events + separate_group_events) * copies)
        )
    )
    assert sorted((row["event_count"], row["unique_pages_viewed"]) for row in rows) == [
        (1, 0),
        (6, 3),
    ]


def test_shared_device_journeys_are_summarized_without_join_explosion(
    spark, monkeypatch
):
    """Joining the device's 4,000 sessions to its 10,000 conversions would produce 40 million rows."""
    scanned_row_counts = []
    original_scan = ordered.scan
    monkeypatch.setattr(
        ordered,
        "scan",
        lambda df, *args, **kwargs: scanned_row_counts.append(df.count())
        or original_scan(df, *args, **kwargs),
    )
    identity_columns = {
        "visitor_id": F.lit("kiosk"),
        "anonymous_id": F.lit("kiosk"),
        "user_id": F.lit(None).cast("string"),
    }
    row_id = F.col("id").cast("string")
    offset = F.col("id") * F.lit(MINUTE)
    sessions_df = spark.range(4_000).withColumns(
        identity_columns
        | {
            "session_id": row_id,
            "session_start": timestamp_literal(BASE_TIME) - offset * 25,
        }
    )
    conversions_df = spark.range(10_000).withColumns(
        identity_columns
        | {
            "conversion_id": row_id,
            "conversion_timestamp": timestamp_literal(BASE_TIME) + offset,
            "conversion_value": F.lit(1),
        }
    )
    assert (
        summarize_journeys(conversions_df, sessions_df, DEFAULT_SETTINGS)
        .agg(F.sum("total_touchpoints"))
        .first()[0]
        == 40_000_000
    )
    enriched_sessions_df = with_later_conversions(
        sessions_df, conversions_df, DEFAULT_SETTINGS.lookback
    )
    assert enriched_sessions_df.agg(F.sum("conversions")).first()[0] == 40_000_000
    assert scanned_row_counts == [4_000 + 2 * 10_000, 2 * 4_000 + 2 * 10_000]


def test_intermediate_results_are_written_to_shared_folder(spark):
    assert materialize(spark.range(3)).count() == 3
    assert (
        get_shared_folder(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )
    assert make_unique_path(spark, "test").startswith(get_shared_folder(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(stub_spark)
