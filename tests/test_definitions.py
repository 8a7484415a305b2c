"""Test that every plan with a reference SQL definition returns the same result as that query."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_frames_equal, run_reference_sql
from touchtrail.plans import definitions
from touchtrail.plans.catalog import discover_plans

PLANS = {
    name: plan for name, plan in discover_plans().items() if name in definitions.names()
}

CASES = [
    *[("odd_feeds", name) for name in PLANS],
    *[
        ("sample_feeds", name)
        for name in ("campaign_roi", "sessionized_events", "cross_device_journeys")
    ],
    *[
        ("empty_feeds", name)
        for name in ("warehouse_full_refresh", "revenue_cube", "ad_delivery_rollup")
    ],
    *[
        ("empty_feeds", name)
        for name in (
            "journeys_incremental_refresh",
            "identity_graph",
            "stream_sessions",
        )
    ],
]


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since Spark overhead dominates runtime on feeds this small."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    feed_dirs = {
        case["feeds"]: request.getfixturevalue(case["feeds"]) for case in selected_cases
    }

    def run_plan(feeds: str, name: str):
        return PLANS[name](spark, feed_dirs[feeds]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["feeds"], case["name"]): pool.submit(run_plan, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("feeds", "name"), CASES)
def test_plan_matches_reference_sql(request, results, feeds, name):
    assert_frames_equal(
        results[feeds, name].result(),
        run_reference_sql(name, request.getfixturevalue(feeds)),
    )
