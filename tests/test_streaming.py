"""Test that streaming results are independent of batch boundaries, row order and failures."""

from __future__ import annotations

import random
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    MICROSECOND,
    time_at,
    make_conversion,
    make_event,
    make_events_df,
    write_parquet,
)
from tests.comparing import (
    assert_frames_equal,
    index_by_key,
    run_reference_sql,
    collect_records,
)
from touchtrail.schemas import CONVERSIONS, WEB_EVENTS
from touchtrail.settings import DEFAULT_SETTINGS
from touchtrail.streaming.budgets import BudgetPacing
from touchtrail.streaming.carts import AbandonedCarts
from touchtrail.streaming.conversions import ConversionCredit, ConversionExposure
from touchtrail.streaming.events import CampaignTraffic, EventLanding, LateEvents
from touchtrail.streaming.job import MicroBatch, StreamJob
from touchtrail.streaming.replay import replay_feeds
from touchtrail.streaming.sessions import LiveSessions
from touchtrail.warehouse.layers import FeedLayers

pytestmark = pytest.mark.usefixtures("many_buckets")

JOBS = {
    "stream_landing_web_events": EventLanding,
    "stream_sessions": LiveSessions,
    "stream_late_events": LateEvents,
    "stream_campaign_traffic": CampaignTraffic,
    "stream_conversion_credit": ConversionCredit,
    "stream_conversion_exposure": ConversionExposure,
    "stream_budget_pacing": BudgetPacing,
}


def run_with_an_outage(job: StreamJob, feeds: str) -> None:
    """Stream the feeds in two random halves, fail the second batch after it publishes one table, then restart."""
    input_dir = Path(job.folder) / "inbox"
    rows_by_feed = {
        feed: pq.read_table(f"{feeds}/{feed.name}.parquet").to_pylist()
        for feed in job.feeds
    }
    for rows in rows_by_feed.values():
        random.Random(3).shuffle(rows)

    def write_batch(batch_index: int) -> None:
        for feed, rows in rows_by_feed.items():
            write_parquet(
                input_dir / f"{feed.name}.parquet" / f"{batch_index}.parquet",
                feed.schema,
                rows[batch_index::2],
            )

    def fail_after_partial_publish(batch: MicroBatch) -> None:
        batch.publish(job.process(batch)[0])
        raise RuntimeError("outage")

    write_batch(0)
    job.start(str(input_dir)).awaitTermination()
    write_batch(1)
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        monkeypatch.setattr(job, "apply", fail_after_partial_publish)
        job.start(str(input_dir)).awaitTermination()
    job.start(str(input_dir)).awaitTermination()


@pytest.fixture(scope="module")
def survivors(
    spark, odd_feeds, tmp_path_factory
) -> Iterator[dict[str, tuple[StreamJob, Future]]]:
    extra_args = {
        ConversionCredit: [
            FeedLayers(spark, odd_feeds, DEFAULT_SETTINGS).session_table()
        ],
        BudgetPacing: [odd_feeds],
    }
    jobs = {
        name: job_cls(
            spark,
            tmp_path_factory.mktemp(name),
            DEFAULT_SETTINGS,
            *extra_args.get(job_cls, []),
        )
        for name, job_cls in JOBS.items()
    }
    with ThreadPoolExecutor(len(jobs)) as pool:
        yield {
            name: (job, pool.submit(run_with_an_outage, job, odd_feeds))
            for name, job in jobs.items()
        }


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_reference_after_out_of_order_input_and_restart(
    survivors, odd_feeds, name
):
    job, future = survivors[name]
    future.result()
    assert_frames_equal(job.result(), run_reference_sql(name, odd_feeds))


def apply_batches(job: StreamJob, *batches: list[dict]) -> None:
    for batch_index, rows in enumerate(batches):
        job.apply(
            MicroBatch(
                make_events_df(job.spark, rows), DEFAULT_SETTINGS, f"test/{batch_index}"
            )
        )


def test_late_event_merges_two_stored_sessions(spark, tmp_path):
    job = LiveSessions(spark, tmp_path, DEFAULT_SETTINGS)
    first_event = make_event(time_at(), page_url="/a", utm_source="x")
    second_event = make_event(time_at(hours=1), page_url="/b")
    apply_batches(
        job,
        [first_event, second_event],
        [make_event(time_at(minutes=30), page_url="/a"), first_event],
        [second_event],
    )
    (session,) = collect_records(job.result())
    assert (
        session["event_count"],
        session["unique_pages_viewed"],
        session["first_touch_source"],
    ) == (3, 2, "x")
    assert len(collect_records(job.sessions.version(1).rows)) == 2


def test_late_events_are_written_to_repair_table_once(spark, tmp_path):
    job = LateEvents(spark, tmp_path, DEFAULT_SETTINGS)
    late_event = make_event(
        time_at(), loaded_at=time_at(minutes=30) + MICROSECOND, page_url="/whole/row"
    )
    other_events = [
        make_event(time_at(), loaded_at=time)
        for time in (None, time_at() - MICROSECOND, time_at(), time_at(minutes=30))
    ]
    apply_batches(job, [late_event, *other_events], [late_event])
    assert_frames_equal(job.repairs.read(), make_events_df(spark, [late_event]))
    counts = {
        arrival: row["events"]
        for arrival, row in index_by_key(job.result(), "arrival").items()
    }
    assert counts == {"unknown": 1, "ahead": 1, "on_time": 2, "late": 1}


def test_backlog_is_processed_in_batches_and_invalid_rows_are_quarantined(
    spark, tmp_path
):
    valid_event = make_event(time_at())
    null_timestamp_event = make_event(None)
    for name, rows in {
        "a": [valid_event],
        "b": [valid_event, null_timestamp_event],
    }.items():
        write_parquet(
            tmp_path / "inbox" / "web_events.parquet" / f"{name}.parquet",
            WEB_EVENTS.schema,
            rows,
        )
    job = EventLanding(spark, tmp_path, DEFAULT_SETTINGS)
    job.start(str(tmp_path / "inbox"), bytes_per_batch=1).awaitTermination()
    assert job.events.current().number == 2
    assert_frames_equal(job.result(), make_events_df(spark, [valid_event]))
    assert_frames_equal(
        job.rejects.read().drop("missing_columns"),
        make_events_df(spark, [null_timestamp_event]),
    )


def test_running_stream_uses_lookback_window_ending_today(spark, tmp_path):
    recent_event = make_event(datetime.now())
    expired_event = make_event(datetime.now() - timedelta(days=100))
    write_parquet(
        tmp_path / "inbox" / "web_events.parquet" / "a.parquet",
        WEB_EVENTS.schema,
        [recent_event, expired_event],
    )
    job = EventLanding(spark, tmp_path, DEFAULT_SETTINGS)
    query = job.start(str(tmp_path / "inbox"), every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_frames_equal(job.result(), make_events_df(spark, [recent_event]))


def test_batch_shuffles_only_affected_visitors_and_rewrites_only_their_buckets(
    spark, tmp_path, monkeypatch
):
    job = LiveSessions(spark, tmp_path, DEFAULT_SETTINGS)
    merge_inputs = []
    monkeypatch.setattr(
        job,
        "_fuse",
        lambda old_df, new_df: merge_inputs.append(collect_records(old_df))
        or LiveSessions._fuse(job, old_df, new_df),
    )
    history = [
        make_event(time_at(days=-day), f"c{i}") for i in range(40) for day in range(12)
    ]
    apply_batches(
        job,
        history,
        [
            make_event(time_at(minutes=5), "c1"),
            make_event(time_at(days=-10, minutes=5), "c2"),
        ],
    )
    assert {row["visitor_id"] for row in merge_inputs[1]} == {"c1", "c2"}
    before = job.sessions.version(1)
    after = job.sessions.version(2)
    assert (len(before.folders), len(before.not_in(after).folders)) == (12, 2)
    assert (
        sum(row["event_count"] for row in collect_records(job.result()))
        == len(history) + 2
    )


def test_stream_fills_missing_loaded_at_column(spark, tmp_path):
    write_parquet(
        tmp_path / "inbox" / "web_events.parquet" / "a.parquet",
        WEB_EVENTS.schema[:-1],
        [make_event(time_at())],
    )
    job = EventLanding(spark, tmp_path, DEFAULT_SETTINGS)
    job.start(str(tmp_path / "inbox")).awaitTermination()
    assert [row["loaded_at"] for row in collect_records(job.result())] == [
        datetime(2024, 5, 26)
    ]


def make_on_time_event(minutes: int, cookie: str, event_type: str, **overrides) -> dict:
    return make_event(
        time_at(minutes=minutes),
        cookie,
        event_type=event_type,
        **{"loaded_at": time_at(minutes=minutes + 1)} | overrides,
    )


def collect_emitted_visitors(
    job: AbandonedCarts, *batches: list[dict]
) -> list[list[str]]:
    """Return the cumulative list of emitted visitor IDs after each batch of events and conversions."""
    input_dir = Path(job.folder) / "inbox"
    emitted_visitors = []
    for batch_index, rows in enumerate(batches):
        for feed in (WEB_EVENTS, CONVERSIONS):
            feed_rows = [row for row in rows if feed.key in row]
            write_parquet(
                input_dir / f"{feed.name}.parquet" / f"{batch_index}.parquet",
                feed.schema,
                feed_rows,
            )
        job.start(str(input_dir)).awaitTermination()
        emitted_visitors.append(
            sorted(row["visitor_id"] for row in collect_records(job.result()))
        )
    return emitted_visitors


def test_abandoned_cart_is_emitted_after_session_closes(spark, tmp_path):
    future_event = make_event(
        time_at(days=5), "wrong clock", event_type="page_view", loaded_at=time_at()
    )
    batches = [
        [
            make_on_time_event(0, "leaves", "add_to_cart"),
            make_on_time_event(0, "buys", "add_to_cart"),
            future_event,
        ],
        [
            make_on_time_event(30, "buys", "form_submit"),
            make_on_time_event(200, "still here", "add_to_cart"),
        ],
    ]
    assert collect_emitted_visitors(
        AbandonedCarts(spark, tmp_path, DEFAULT_SETTINGS), *batches
    ) == [[], ["leaves"]]


def test_cart_is_not_emitted_after_any_checkout_type(spark, tmp_path):
    cart_events = [
        make_on_time_event(0, cookie, "add_to_cart")
        for cookie in ("leaves", "unstamped", "logs in", "pays", "slow")
    ]
    late_submit = make_on_time_event(
        2, "slow", "form_submit", loaded_at=time_at(minutes=55)
    )
    first_batch = [
        *cart_events,
        make_on_time_event(0, "phone", "add_to_cart", user_id="pays elsewhere"),
        make_on_time_event(5, "unstamped", "form_submit", loaded_at=None),
        make_on_time_event(5, "logs in", "form_submit", user_id="u1"),
        make_on_time_event(50, "passer-by", "page_view"),
    ]
    second_batch = [
        make_conversion(time_at(minutes=4), "pays", conversion_type="purchase"),
        make_conversion(
            time_at(minutes=40),
            "laptop",
            user_id="pays elsewhere",
            conversion_type="purchase",
        ),
        make_conversion(time_at(minutes=4), "leaves", conversion_type="lead"),
        late_submit,
        make_on_time_event(200, "passer-by", "page_view"),
    ]
    job = AbandonedCarts(spark, tmp_path, DEFAULT_SETTINGS)
    assert collect_emitted_visitors(job, first_batch, second_batch) == [[], ["leaves"]]
    assert [row["event_id"] for row in collect_records(job.late_events.read())] == [
        late_submit["event_id"]
    ]


def test_abandoned_carts_match_reference_for_single_batch(spark, odd_feeds, tmp_path):
    actual_df = replay_feeds(
        AbandonedCarts(spark, tmp_path, DEFAULT_SETTINGS), odd_feeds, deliveries=1
    )
    assert_frames_equal(
        actual_df, run_reference_sql("abandoned_carts_in_hindsight", odd_feeds)
    )
