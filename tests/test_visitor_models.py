"""Test model accuracy on held-out data and estimators on synthetic data with known ground truth."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    time_at,
    make_conversion,
    make_conversions_df,
    make_event,
    make_events_df,
    make_df,
    make_impression,
    make_impressions_df,
    write_feeds,
)
from tests.comparing import (
    FEED_NAMES,
    assert_frames_equal,
    index_by_key,
    run_reference_sql,
    collect_records,
)
from touchtrail.functions.times import WEEK
from touchtrail.models.audiences import VISITOR_FEATURES
from touchtrail.models.automation import filter_human_traffic, score_visitors
from touchtrail.models.device_links import compare_cookies, link_devices
from touchtrail.models.lift import estimate_lift
from touchtrail.plans import ads, campaigns, people
from touchtrail.schemas import AD_HOLDOUTS_SCHEMA, WEB_EVENTS
from touchtrail.settings import DEFAULT_SETTINGS
from touchtrail.warehouse.layers import FeedLayers


def auc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def log_loss(labels: pd.Series, probabilities: pd.Series | float) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_propensity_outperforms_event_count_and_base_rate_baselines(
    spark, large_sample_feeds
):
    sessions = (
        run_reference_sql("processed_sessions", large_sample_feeds)
        .to_pandas()
        .dropna(subset="visitor_id")
    )
    journeys = run_reference_sql("customer_journeys", large_sample_feeds).to_pandas()
    sessions["followed"] = sessions.session_id.isin(
        journeys[journeys.days_before_conversion <= 7].session_id
    )
    test_sessions = sessions[
        (sessions.session_start >= "2024-04-29")
        & (sessions.session_start < "2024-05-20")
    ]
    base_rate = sessions[sessions.session_start < "2024-04-22"].followed.mean()

    predictions = (
        people.conversion_propensity(spark, large_sample_feeds).toArrow().to_pandas()
    )
    assert sorted(predictions.session_id) == sorted(test_sessions.session_id)
    predictions = predictions.merge(test_sessions, on="session_id")
    assert predictions.converted.equals(predictions.followed)
    assert auc(predictions.converted, predictions.score) > max(
        auc(predictions.converted, predictions.event_count) + 0.03, 0.7
    )
    assert log_loss(predictions.converted, predictions.score) < log_loss(
        predictions.converted, base_rate
    )


def test_propensity_scores_do_not_leak_future_data(spark, tmp_path):
    events = [
        make_event(time_at(days=day), cookie)
        for cookie in "abcd"
        for day in (-30, -20, 1)
    ]
    conversions = [make_conversion(time_at(days=-19), "a")]
    past_feeds = write_feeds(
        tmp_path / "past", web_events=events, conversions=conversions
    )
    events.append(make_event(time_at(days=2), "b"))
    conversions.append(make_conversion(time_at(days=2), "b"))
    future_feeds = write_feeds(
        tmp_path / "future", web_events=events, conversions=conversions
    )
    baseline, with_future = (
        index_by_key(people.conversion_propensity(spark, feeds), "session_id")
        for feeds in (past_feeds, future_feeds)
    )
    assert sum(with_future[session_id]["converted"] for session_id in baseline) == 1
    assert [
        with_future[session_id]["score"] for session_id in baseline
    ] == pytest.approx([row["score"] for row in baseline.values()])


def test_click_prediction_outperforms_ad_format_ctr_baseline(
    spark, sample_feeds, tmp_path
):
    labeled = (
        run_reference_sql("landing_ad_impressions", sample_feeds)
        .to_pandas()
        .dropna(subset="was_clicked")
    )
    labeled = labeled.assign(
        clicked=labeled.was_clicked.astype(bool),
        ad_format=labeled.ad_format.fillna("(null)"),
    )
    is_train = labeled.impression_timestamp < "2024-05-06"

    predictions = (
        ads.ad_click_prediction(spark, sample_feeds, target=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert sorted(predictions.impression_id) == sorted(labeled[~is_train].impression_id)
    assert len(list(tmp_path.glob("click-model-*/metadata"))) == 1
    predictions = predictions.merge(labeled, on="impression_id")
    format_ctr = predictions.ad_format.map(
        labeled[is_train].groupby("ad_format").clicked.mean()
    ).fillna(0)
    assert (
        auc(predictions.clicked, predictions.score)
        > auc(predictions.clicked, format_ctr) + 0.05
    )
    assert log_loss(predictions.clicked, predictions.score) < log_loss(
        predictions.clicked, labeled[is_train].clicked.mean()
    )


@pytest.mark.parametrize("feeds", ["sample_feeds", "odd_feeds"])
def test_clusters_are_compact_and_ordered_by_activity(request, spark, feeds):
    feeds_dir = request.getfixturevalue(feeds)
    visitors = (
        people.visitor_clusters(spark, feeds_dir)
        .toArrow()
        .to_pandas()
        .set_index("visitor_id")
        .sort_index()
    )
    expected = (
        run_reference_sql("processed_sessions", feeds_dir)
        .to_pandas()
        .groupby("visitor_id")
        .agg(
            sessions=("session_number", "size"),
            events=("event_count", "sum"),
            total_seconds=("session_duration_seconds", "sum"),
            campaigns=("first_touch_campaign", "nunique"),
        )
    )
    pd.testing.assert_frame_equal(visitors[list(VISITOR_FEATURES)], expected)
    log_features = np.log1p(expected.to_numpy())
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def compute_centroids(labels: np.ndarray) -> np.ndarray:
        return np.array([points[labels == label].mean(axis=0) for label in range(5)])

    labels = visitors.cluster_id.to_numpy()
    baseline_labels = np.zeros(len(points), dtype=int)
    for label, member_indices in enumerate(
        np.array_split(points.sum(axis=1).argsort(kind="stable"), 5)
    ):
        baseline_labels[member_indices] = label
    nearest_labels = (
        ((points[:, None] - compute_centroids(labels)) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert set(labels) == set(range(5))
    assert (nearest_labels == labels).mean() >= 0.98
    assert ((points - compute_centroids(labels)[labels]) ** 2).sum() <= (
        (points - compute_centroids(baseline_labels)[baseline_labels]) ** 2
    ).sum()
    assert list(compute_centroids(labels).sum(axis=1).argsort()) == list(range(5))


def test_identical_visitors_share_one_cluster(spark, tmp_path):
    feeds = write_feeds(
        tmp_path, web_events=[make_event(time_at(), cookie) for cookie in "abc"]
    )
    assert [
        row["cluster_id"]
        for row in collect_records(people.visitor_clusters(spark, feeds))
    ] == [0, 0, 0]


def test_lift_recovers_true_effect_despite_targeting_bias(spark):
    # Baseline conversion rates are 8/20 on mobile and 1/20 on desktop. The "idle" campaign targets mobile with no effect;
    # "effective" raises the desktop rate by 4/20, giving 300 incremental conversions across its 1,500 cookies.
    rng = random.Random(5)
    events, impressions, conversions = [], [], []
    for i in range(6000):
        cookie = f"c{i}"
        event_time = time_at(days=-rng.uniform(0, 50))
        device, campaign, conversions_per_20 = (
            ("mobile", "idle", 8) if i % 2 else ("desktop", "effective", 1)
        )
        events.append(make_event(event_time, cookie, device_type=device))
        if i % 4 < 2:
            impressions.append(
                make_impression(
                    event_time + timedelta(minutes=1), cookie, campaign_id=campaign
                )
            )
            conversions_per_20 += 4 if campaign == "effective" else 0
        if i // 4 % 20 < conversions_per_20:
            conversions.append(make_conversion(event_time + timedelta(hours=5), cookie))
    feed_dfs = (
        make_events_df(spark, events),
        make_impressions_df(spark, impressions),
        make_conversions_df(spark, conversions),
    )
    lift = index_by_key(estimate_lift(*feed_dfs, WEEK, DEFAULT_SETTINGS), "campaign_id")
    assert (
        lift["idle"]["observed_conversions"] > lift["effective"]["observed_conversions"]
    )
    assert lift["idle"]["incremental_low"] < 0 < lift["idle"]["incremental_high"]
    assert (
        200
        < lift["effective"]["incremental_low"]
        < 300
        < lift["effective"]["incremental_high"]
        < 400
    )
    assert lift["effective"]["incremental_conversions"] == pytest.approx(300)
    assert (
        lift["effective"]["matched_episodes"] == lift["effective"]["episodes"] == 1500
    )


def test_lift_splits_episode_conversion_across_campaigns_without_double_counting(spark):
    events = [make_event(time_at(), f"c{i}") for i in range(10)]
    impression_times = {
        "first": time_at(minutes=1),
        "second": time_at(days=1),
        "too late": time_at(days=3),
    }
    impressions = [
        make_impression(time, "c0", campaign_id=campaign)
        for campaign, time in impression_times.items()
        for _ in range(2)
    ]
    conversions = [make_conversion(time_at(days=2), "c0")]
    feed_dfs = (
        make_events_df(spark, events),
        make_impressions_df(spark, impressions),
        make_conversions_df(spark, conversions),
    )
    lift = index_by_key(estimate_lift(*feed_dfs, WEEK, DEFAULT_SETTINGS), "campaign_id")
    actual = {
        campaign: (row["incremental_conversions"], row["covered_share"])
        for campaign, row in lift.items()
    }
    assert actual == {"first": (0.5, 1), "second": (0.5, 1), "too late": (0, 0)}


def test_lift_handles_weekly_exposure_and_conversions_with_only_user_id(spark):
    # All cookies see weekly brand ads. In the final week, half are retargeted instead, adding 6 conversions among those 20.
    events = []
    impressions = [make_impression(time_at(), None, campaign_id="no cookie")]
    conversions = []
    for i in range(40):
        cookie, user_id, is_retargeted = f"c{i}", f"u{i}", i % 2
        events += [
            make_event(time_at(days=-40), cookie, user_id=user_id),
            make_event(time_at(), cookie),
        ]
        impressions += [
            make_impression(time_at(days=-6, weeks=-week), cookie, campaign_id="brand")
            for week in range(9)
        ]
        impressions += [
            make_impression(time_at(minutes=1), cookie, campaign_id="retargeting")
        ] * is_retargeted
        if i // 2 < 2 + 6 * is_retargeted:
            conversions.append(make_conversion(time_at(days=2), None, user_id=user_id))
    feed_dfs = (
        make_events_df(spark, events),
        make_impressions_df(spark, impressions),
        make_conversions_df(spark, conversions),
    )
    lift = index_by_key(estimate_lift(*feed_dfs, WEEK, DEFAULT_SETTINGS), "campaign_id")
    assert {campaign: row["impressions"] for campaign, row in lift.items()} == {
        "no cookie": 1,
        "brand": 360,
        "retargeting": 20,
    }
    assert (
        lift["retargeting"]["covered_share"],
        lift["no cookie"]["covered_share"],
    ) == (1, 0)
    assert lift["retargeting"]["incremental_conversions"] == pytest.approx(6)
    assert lift["brand"]["episodes"] == pytest.approx(
        20 * 8 + 20 * (7 + 6 / 7), rel=1e-3
    )


def test_holdout_lift_removes_bias_from_unobserved_intent(spark):
    # The platform targets 80 high-intent cookies and holds out half. Conversion is 60% with the ad and 40% without.
    events = [make_event(time_at(), f"c{i}") for i in range(200)]
    impressions = [make_impression(time_at(minutes=1), f"c{i}") for i in range(40)]
    impressions.append(
        make_impression(time_at(days=-20), "elsewhere", campaign_id="untested")
    )
    holdouts = [
        {
            "campaign_id": "k1",
            "anonymous_id": f"c{i}",
            "withheld_at": time_at(minutes=1),
        }
        for i in range(40, 80)
    ]
    conversions = [
        make_conversion(time_at(days=1), f"c{i}")
        for i in range(80)
        if i % 10 < (6 if i < 40 else 4)
    ]
    feed_dfs = (
        make_events_df(spark, events),
        make_impressions_df(spark, impressions),
        make_conversions_df(spark, conversions),
    )
    lift = index_by_key(
        estimate_lift(
            *feed_dfs,
            WEEK,
            DEFAULT_SETTINGS,
            make_df(spark, AD_HOLDOUTS_SCHEMA, [*holdouts * 2, {}]),
        ),
        "campaign_id",
    )
    assert lift["k1"]["incremental_conversions"] == pytest.approx(20)
    assert lift["k1"]["holdout_incremental_conversions"] == pytest.approx(8)
    assert lift["untested"]["holdout_incremental_conversions"] is None


def test_device_links_recover_masked_logins(spark, large_sample_feeds):
    """Mask the logins of half the accounts, then use them as ground truth to evaluate the predicted links."""
    events_df = FeedLayers(spark, large_sample_feeds, DEFAULT_SETTINGS).admitted(
        WEB_EVENTS
    )
    is_masked = F.pmod(F.xxhash64("user_id"), 2) == 0
    logins = (
        events_df.select("anonymous_id", "user_id", is_masked.alias("hidden"))
        .dropna()
        .distinct()
        .toPandas()
    )
    single_user_cookies = logins.drop_duplicates("anonymous_id", keep=False).set_index(
        "anonymous_id"
    )
    masked_df = events_df.withColumn("user_id", F.when(~is_masked, F.col("user_id")))

    links = index_by_key(
        link_devices(masked_df, make_conversions_df(spark, [])), "cookie_a", "cookie_b"
    )
    user_by_cookie = single_user_cookies.user_id.to_dict()
    is_correct = [
        user_by_cookie[a] == user_by_cookie[b]
        for a, b in links
        if a in user_by_cookie and b in user_by_cookie
    ]
    cookies_per_account = single_user_cookies[
        single_user_cookies.hidden
    ].user_id.value_counts()
    assert np.mean(is_correct) > 0.9
    assert (
        sum(is_correct)
        > 0.6 * (cookies_per_account * (cookies_per_account - 1) // 2).sum()
    )


def test_public_ip_yields_no_more_candidate_pairs_than_cookies(spark):
    events_df = make_events_df(
        spark,
        [
            make_event(time_at(minutes=i), f"c{i}", ip_address="192.0.2.1")
            for i in range(300)
        ],
    )
    assert [row["crowding"] for row in collect_records(compare_cookies(events_df))] == [
        "public"
    ] * 299
    assert (
        collect_records(link_devices(events_df, make_conversions_df(spark, []))) == []
    )


def test_all_household_cookie_pairs_are_compared_even_behind_shared_gateway(spark):
    def make_interleaved_events(cookies: str, **location: str) -> list[dict]:
        return [
            make_event(time_at(days=day, hours=i), cookie, **location)
            for day in range(10)
            for i, cookie in enumerate(cookies)
        ]

    events = make_interleaved_events(
        "abcd", ip_address="192.0.2.1"
    ) + make_interleaved_events("efgh", ip_address="192.0.2.2", geo_city="North")
    events += [
        make_event(
            time_at(days=-1, minutes=i),
            f"c{i}",
            ip_address="192.0.2.2",
            geo_city="South",
        )
        for i in range(300)
    ]
    pairs = set(
        index_by_key(
            compare_cookies(make_events_df(spark, events)), "cookie_a", "cookie_b"
        )
    )
    assert pairs >= {*combinations("abcd", 2), *combinations("efgh", 2)}
    assert len(pairs) == 6 + 6 + 300


def test_distinguishes_bots_and_shared_devices_from_humans(spark):
    events = [
        *[
            make_event(
                time_at(days=day, minutes=i + i % 2 / 3), "keen", geo_city="North"
            )
            for day in range(20)
            for i in range(30)
        ],
        *[
            make_event(time_at(minutes=2 * i, seconds=i % 3), "metronome")
            for i in range(50)
        ],
        *[
            make_event(time_at(hours=i, minutes=i % 2 * 20), "overnight")
            for i in range(24)
        ],
        *[make_event(time_at(seconds=i / 2), "fast") for i in range(100)],
        *[make_event(time_at(hours=i), "tireless") for i in range(72)],
        make_event(time_at(), "declared", user_agent="ExampleBot/2.1"),
        *[
            make_event(time_at(days=i), "kiosk", user_id=user_id)
            for i in range(8)
            for user_id in (None, f"u{i}")
        ],
        make_event(time_at(), "clicker"),
        make_event(time_at(), None),
    ]
    clicks = [
        make_impression(time_at(), cookie, was_clicked=True)
        for cookie in ["clicker"] * 100 + ["keen", "stranger"]
    ]
    scores_df = score_visitors(
        make_events_df(spark, events), make_impressions_df(spark, clicks)
    )
    scores_by_visitor = index_by_key(scores_df, "visitor_id")
    assert {
        visitor_id: (row["verdict"], row["reasons"])
        for visitor_id, row in scores_by_visitor.items()
        if row["verdict"] != "person"
    } == {
        "fast": ("bot", "peak_events_per_minute,excess_steady_pauses"),
        "tireless": (
            "bot",
            "peak_active_hours_per_day,unbroken_hours,excess_steady_pauses",
        ),
        "metronome": ("bot", "excess_steady_pauses"),
        "overnight": ("bot", "peak_active_hours_per_day,unbroken_hours"),
        "declared": ("bot", "crawler_agents"),
        "clicker": ("bot", "excess_clicks"),
        "kiosk": ("shared_device", "accounts"),
    }
    assert (
        scores_by_visitor["keen"]["events"],
        scores_by_visitor["clicker"]["ad_cost"],
    ) == (600, 100)
    assert set(
        index_by_key(filter_human_traffic(scores_df, scores_df), "visitor_id")
    ) == {"keen", *(f"u{i}" for i in range(8))}


def test_human_traffic_roi_matches_reference_without_flagged_visitors(
    spark, sample_feeds, tmp_path
):
    scores = collect_records(people.automated_traffic_detection(spark, sample_feeds))
    flagged_ids = {row["visitor_id"] for row in scores if row["verdict"] != "person"}
    assert max(scores, key=lambda row: row["events"])["visitor_id"] in flagged_ids
    assert len(flagged_ids) < len(scores) / 100
    rows_by_feed = {
        name: pq.read_table(f"{sample_feeds}/{name}.parquet").to_pylist()
        for name in FEED_NAMES
    }
    rows_by_feed["web_events"] = [
        row
        for row in rows_by_feed["web_events"]
        if (row["user_id"] or row["anonymous_id"]) not in flagged_ids
    ]
    expected = run_reference_sql("campaign_roi", write_feeds(tmp_path, **rows_by_feed))
    assert_frames_equal(
        campaigns.campaign_roi_human_traffic(spark, sample_feeds), expected
    )


@pytest.mark.parametrize(
    "plan",
    [
        people.conversion_propensity,
        people.visitor_clusters,
        people.probabilistic_device_links,
        people.automated_traffic_detection,
        ads.ad_click_prediction,
        ads.ad_incremental_lift,
    ],
)
def test_empty_feeds_return_no_rows(spark, empty_feeds, plan):
    assert collect_records(plan(spark, empty_feeds)) == []
