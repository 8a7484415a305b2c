"""Test reports against hand-calculated results for a small synthetic e-commerce dataset.

Cookie a visits via paid search, directly a day later, and via a newsletter after a week. It converts for 10 at the
end of its first session's grace period, and for 90 on day 8. Cookie b visits twice via paid search and converts for
50 on day 3. Cookie c and a visitor with no IDs each visit once and never convert. Two more conversions on day 3 have
no matching session.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    MICROSECOND,
    time_at,
    make_conversion,
    make_event,
    make_impression,
    write_feeds,
)
from tests.comparing import index_by_key
from touchtrail.plans import ads, campaigns, channels, journeys, people, sessions

SEARCH = {
    "utm_campaign": "spring",
    "utm_source": "g",
    "utm_medium": "cpc",
    "event_type": "page_view",
}
NEWSLETTER = {"utm_campaign": "news", "utm_source": "mail", "utm_medium": "email"}


def may_date(day: int) -> date:
    return date(2024, 5, day)


def clicked(timestamp) -> dict:
    return {"was_clicked": True, "click_timestamp": timestamp}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory) -> Callable:
    """Return a function that runs a plan on the test dataset and maps each row's key to the selected column values."""
    feeds = write_feeds(
        tmp_path_factory.mktemp("shop"),
        web_events=[
            make_event(
                time_at(),
                "a",
                **SEARCH,
                utm_term="shoes",
                device_type="mobile",
                event_id="arrival of a",
            ),
            make_event(time_at(minutes=1), "a", event_type="click"),
            make_event(time_at(minutes=2), "a", event_type="form_submit"),
            make_event(
                time_at(days=1), "a", event_type="page_view", device_type="desktop"
            ),
            make_event(
                time_at(days=7),
                "a",
                **NEWSLETTER,
                event_type="click",
                device_type="desktop",
            ),
            make_event(time_at(days=7, minutes=1), "a", event_type="page_view"),
            make_event(
                time_at(), "b", **SEARCH, utm_term="boots", device_type="mobile"
            ),
            make_event(
                time_at(days=2),
                "b",
                **SEARCH,
                utm_term="boots",
                device_type="mobile",
                event_id="return of b",
            ),
            make_event(time_at(days=2, minutes=1), "b", event_type="click"),
            make_event(time_at(), "c", **SEARCH, utm_term="hats"),
            make_event(time_at(), None, **SEARCH, utm_term="hats"),
        ],
        ad_impressions=[
            make_impression(time_at(minutes=1), "a", "2"),
            make_impression(
                time_at(days=-1),
                "a",
                "7",
                impression_id="for a",
                **clicked(time_at(minutes=-5)),
            ),
            make_impression(
                time_at(),
                "c",
                "5",
                impression_id="for c",
                **clicked(time_at() + MICROSECOND),
            ),
            make_impression(
                time_at(days=2),
                "b",
                "3",
                impression_id="for b",
                campaign_id="k2",
                **clicked(time_at(days=2)),
            ),
            make_impression(
                time_at(),
                None,
                None,
                impression_id="for nobody",
                campaign_id="k2",
                **clicked(time_at()),
            ),
            make_impression(
                time_at(days=2), "z", "0", impression_id="for z", campaign_id="k2"
            ),
        ],
        conversions=[
            make_conversion(
                time_at(minutes=7),
                "a",
                "10",
                conversion_id="first of a",
                product_ids=["p", "p", None, "q"],
            ),
            make_conversion(
                time_at(days=8),
                "a",
                "90",
                conversion_id="second of a",
                product_ids=["p"],
            ),
            make_conversion(
                time_at(days=3), "b", "50", conversion_id="of b", product_ids=[]
            ),
            make_conversion(
                time_at(days=3), "z", "8", conversion_id="of z", product_ids=["p"]
            ),
            make_conversion(time_at(days=3), None, None, conversion_id="of nobody"),
        ],
        ad_campaigns=[{"campaign_id": "k1", "utm_campaign": "spring"}],
    )

    def run_plan(plan: Callable, key_columns: str, columns: str) -> dict:
        def decimal_to_float(value: object) -> object:
            return float(value) if isinstance(value, Decimal) else value

        rows_by_key = index_by_key(plan(spark, feeds), *key_columns.split())
        return {
            key: pytest.approx(
                [decimal_to_float(row[name]) for name in columns.split()]
            )
            for key, row in rows_by_key.items()
        }

    return run_plan


def test_revenue_cube_counts_distinct_conversions_and_sessions_per_cell(report):
    columns = "touchpoints conversions sessions last_touch_revenue linear_attribution_revenue position_based_revenue"
    cube = report(
        journeys.revenue_cube, "rolled_up week_start medium device_type", columns
    )
    assert cube[7, None, None, None] == [6, 3, 5, 150, 150, 140]
    assert cube[5, None, "cpc", None] == [4, 3, 3, 60, 90, 86]
    assert cube[5, None, None, None] == [1, 1, 1, 0, 30, 18]
    assert cube[6, None, None, "desktop"] == [2, 1, 2, 90, 60, 54]
    assert cube[3, date(2024, 4, 29), None, None] == [3, 2, 3, 60, 60, 50]
    assert cube[3, may_date(6), None, None] == [3, 1, 3, 90, 90, 90]


def test_booked_revenue_reconciles_with_attributed_and_reported_revenue(report):
    columns = """conversions booked_value unattributed_conversions unattributed_value time_decay_revenue
        position_based_revenue two_touch_shortfall reported_linear_revenue"""
    assert report(journeys.revenue_reconciliation, "conversion_date", columns) == {
        may_date(1): [1, 10, 0, 0, 10, 10, 0, 10],
        may_date(4): [3, 58, 2, 8, 50, 40, 10, 50],
        may_date(9): [1, 90, 0, 0, 90, 90, 0, 30],
    }


def test_spend_reconciliation_accounts_for_unattributed_and_double_counted_spend(
    report,
):
    columns = "impressions billed_spend in_session_spend journey_spend_once journey_spend_charged"
    assert report(ads.spend_reconciliation, "campaign_id", columns) == {
        "k1": [3, 14, 7, 2, 4],
        "k2": [3, 3, 3, 3, 3],
    }


def test_funnel_counts_only_stages_reached_in_order(report):
    assert report(
        sessions.session_funnel,
        "campaign",
        "sessions viewed clicked submitted converted",
    ) == {
        "spring": [5, 5, 2, 1, 1],
        "news": [1, 1, 0, 0, 0],
        None: [1, 1, 0, 0, 0],
    }


def test_visitors_stay_in_acquisition_cohort_regardless_of_return_medium(report):
    columns = "cohort_visitors active_visitors sessions retention linear_revenue cumulative_revenue_per_visitor"
    assert report(
        people.acquisition_cohorts, "cohort_week medium week_offset", columns
    ) == {
        (date(2024, 4, 29), "cpc", 0): [3, 3, 5, 1, 120, 40],
        (date(2024, 4, 29), "cpc", 1): [3, 1, 1, 1 / 3, 30, 50],
    }


def test_survival_decreases_on_conversion_but_not_on_censoring(report):
    assert report(
        people.conversion_survival,
        "medium elapsed_days",
        "at_risk converted censored survival",
    ) == {
        ("cpc", 0): [3, 1, 0, 2 / 3],
        ("cpc", 3): [2, 1, 0, 1 / 3],
        ("cpc", 25): [1, 0, 1, 1 / 3],
    }


def test_click_takes_precedence_over_later_view_and_view_through_window_is_one_day(
    report,
):
    assert report(
        ads.ad_click_view_credit,
        "conversion_id",
        "basis impression_id conversion_value",
    ) == {
        "first of a": ["click", "for a", 10],
        "second of a": ["click", "for a", 90],
        "of b": ["click", "for b", 50],
        "of z": ["view", "for z", 8],
        "of nobody": ["none", None, None],
    }


def test_click_matches_arrival_zero_to_five_minutes_later(report):
    assert report(
        ads.ad_click_arrivals, "impression_id", "status event_id seconds_to_arrival"
    ) == {
        "for a": ["tagged", "arrival of a", 300],
        "for b": ["unconfirmed", "return of b", 0],
        "for c": ["lost", None, None],
        "for nobody": ["untraceable", None, None],
    }


def test_assist_share_is_relative_to_all_conversions_of_closing_medium(report):
    columns = "conversions assisted_value assisting_touchpoints share_of_closed"
    assert report(
        channels.assisted_conversions, "assisting_medium closing_medium", columns
    ) == {
        ("cpc", "email"): [1, 90, 1, 1],
        (None, "email"): [1, 90, 1, 1],
        ("cpc", "cpc"): [1, 50, 1, 0.5],
    }


def test_model_comparison_reports_revenue_share_and_ratio_to_last_touch(report):
    columns = "revenue credited_conversions revenue_share ratio_to_last_touch"
    comparison = report(
        journeys.credit_model_comparison, "source medium model", columns
    )
    decay_weight = math.exp(-0.1) / (math.exp(-0.1) + math.exp(-0.7) + math.exp(-0.8))
    assert len(comparison) == 3 * 5
    assert comparison["g", "cpc", "first_touch"] == [150, 3, 1, 2.5]
    assert comparison["g", "cpc", "position_based"] == [86, 2.2, 86 / 140, 86 / 60]
    assert comparison[None, None, "linear"] == [30, 1 / 3, 0.2, None]
    assert comparison["mail", "email", "time_decay"] == [
        90 * decay_weight,
        decay_weight,
        0.6 * decay_weight,
        decay_weight,
    ]


def test_order_revenue_is_allocated_to_products_by_quantity(report):
    columns = "conversions credited_units linear_revenue"
    assert report(
        campaigns.product_campaign_revenue, "product_id campaign_name", columns
    ) == {
        ("p", "spring"): [2, 2 + 1 / 3, 20 / 3 + 30],
        ("q", "spring"): [1, 1, 10 / 3],
        ("p", None): [1, 1 / 3, 30],
        ("p", "news"): [1, 1 / 3, 30],
    }


def test_keywords_are_ranked_by_last_touch_revenue(report):
    columns = "keyword sessions conversions last_touch_revenue"
    assert report(
        campaigns.top_keywords_by_revenue, "campaign_name keyword_rank", columns
    ) == {
        ("spring", 1): ["boots", 2, 1, 50],
        ("spring", 2): ["shoes", 1, 1, 10],
        ("spring", 3): ["hats", 2, 0, 0],
    }


def test_visitor_profiles_ignore_null_campaigns_and_null_visitors(report):
    columns = "sessions events first_campaign last_campaign main_device conversions linear_revenue activity_percentile"
    assert report(people.visitor_profiles, "visitor_id", columns) == {
        "a": [3, 6, "spring", "news", "desktop", 2, 100, 1],
        "b": [2, 3, "spring", "spring", "mobile", 1, 50, 2 / 3],
        "c": [1, 1, "spring", "spring", None, 0, 0, 1 / 3],
    }


def test_daily_trend_fills_missing_dates_and_uses_seven_day_rolling_window(report):
    columns = "sessions ad_spend linear_revenue ad_spend_7d linear_revenue_7d roas_7d"
    trend = report(campaigns.campaign_daily_trend, "campaign_name report_day", columns)
    assert len(trend) == 2 * 91
    assert [trend["spring", may_date(day)] for day in (1, 7, 8, 9, 16)] == [
        [4, 2, 10, 2, 10, 5],
        [0, 0, 0, 5, 60, 12],
        [0, 0, 0, 3, 50, 50 / 3],
        [0, 2, 30, 5, 80, 16],
        [0, 0, 0, 0, 0, None],
    ]
