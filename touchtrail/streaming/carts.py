"""Abandoned cart detection that emits each cart once, as early as possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchtrail.functions.times import calendar_date, shift_timestamp
from touchtrail.operators.joins import union_by_name
from touchtrail.operators.landing import admitted
from touchtrail.operators.ordered import asof_join
from touchtrail.operators.sessions import (
    BASE_EVENT_COLUMNS,
    SESSION_KEY,
    Measure,
    build_partial_sessions,
    drop_null_visitors,
    merge_partial_sessions,
)
from touchtrail.operators.site import ADD_TO_CART, FORM_SUBMIT
from touchtrail.runtime import create_empty_df, materialize, run_concurrently
from touchtrail.schemas import CONVERSIONS, STRING, TIMESTAMP, WEB_EVENTS, make_schema
from touchtrail.settings import Settings
from touchtrail.sources.tables import TableLayout, TableVersion
from touchtrail.streaming.job import MicroBatch, StreamJob
from touchtrail.warehouse.store import build_landing_layout
from touchtrail.warehouse.updates import append_new_events

PURCHASE = "purchase"

CARTS_LAYOUT = TableLayout(
    make_schema(
        visitor_id=STRING,
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        first_touch_campaign=STRING,
        last_cart_at=TIMESTAMP,
    ),
    time="session_end",
    period="week",
    sort_by=("session_end", "visitor_id"),
)
CHECKOUTS_LAYOUT = TableLayout(
    make_schema(shopper=STRING, checked_out_at=TIMESTAMP),
    time="checked_out_at",
    sort_by=("shopper",),
)
WATERMARK_LAYOUT = TableLayout(make_schema(watermark=TIMESTAMP))


class AbandonedCarts(StreamJob):
    """Appends each closed visit that has an add-to-cart event and no subsequent checkout.

    A visit is a session keyed by cookie, so a login does not split it; it is emitted with its latest user ID,
    if any. A checkout is a form submission or purchase by that cookie or user, up to two session gaps after
    the visit. Late checkouts count as long as they arrive before the cart is emitted.

    Reminders are time-sensitive and cannot be retracted, so this job uses a watermark: the latest load time minus
    one session gap. Device clocks never advance it, and event times are clamped to their load time. Only visits
    that the watermark has not closed are kept in state. Events older than the watermark go to `late_events`.
    Input files must appear in arrival order.
    """

    feeds = {
        WEB_EVENTS: (*BASE_EVENT_COLUMNS, "event_type", "utm_campaign", "loaded_at"),
        CONVERSIONS: (
            *CONVERSIONS.required,
            "anonymous_id",
            "user_id",
            "conversion_type",
        ),
    }

    def __init__(self, spark: SparkSession, folder: str, settings: Settings) -> None:
        super().__init__(spark, folder, settings)
        event_time = F.col("event_timestamp")
        self.measures = {
            "session_start": Measure(F.min, event_time),
            "session_end": Measure(F.max, event_time),
            "opening": Measure(F.min, F.struct(event_time, "event_id", "utm_campaign")),
            "login": Measure(
                F.max,
                F.when(F.col("user_id").isNotNull(), F.struct(event_time, "user_id")),
            ),
            "last_cart_at": Measure(
                F.max, F.when(F.col("event_type") == ADD_TO_CART, event_time)
            ),
        }
        self.carts = self.table("abandoned_carts", CARTS_LAYOUT)
        self.checkouts = self.table("cart_checkouts", CHECKOUTS_LAYOUT)
        self.late_events = self.table(
            "late_cart_events", build_landing_layout(WEB_EVENTS, self.feeds[WEB_EVENTS])
        )
        self.open_visits = self.table(
            "open_visits",
            TableLayout(self._pieces(create_empty_df(spark, WEB_EVENTS.schema)).schema),
        )
        self.watermark = self.table("cart_watermark", WATERMARK_LAYOUT)

    def process(self, batch: MicroBatch) -> list[TableVersion]:
        cutoff = batch.settings.cutoff
        gap = self.settings.session_gap
        events = admitted(batch.rows, WEB_EVENTS, cutoff)
        purchases = admitted(batch.rows, CONVERSIONS, cutoff).filter(
            F.col("conversion_type") == PURCHASE
        )
        prev_watermark = batch.base(self.watermark)
        prev_open_visits = batch.base(self.open_visits)
        is_late = F.coalesce(
            _clamped_event_time() < prev_watermark.rows.scalar(), F.lit(False)
        )
        watermark_candidates = union_by_name(
            prev_watermark.rows,
            events.select(shift_timestamp("loaded_at", -gap).alias("watermark")),
        )
        partial_sessions = union_by_name(
            prev_open_visits.rows, self._pieces(events.filter(~is_late))
        )
        visits, watermark, checkouts, late_events = run_concurrently(
            self.spark,
            lambda: materialize(
                merge_partial_sessions(partial_sessions, F.lit(gap), self.measures)
            ),
            lambda: prev_watermark.emptied().adding(
                watermark_candidates.agg(F.max("watermark").alias("watermark"))
            ),
            lambda: batch.base(self.checkouts)
            .between(cutoff)
            .adding(_extract_checkouts(events, purchases)),
            lambda: append_new_events(
                batch.base(self.late_events), events.filter(is_late), cutoff
            ),
        )
        visits = visits.withColumn("due", shift_timestamp("session_end", 2 * gap))
        is_closed = F.coalesce(
            shift_timestamp("session_end", gap) < watermark.rows.scalar(), F.lit(False)
        )
        carts, open_visits = run_concurrently(
            self.spark,
            lambda: batch.base(self.carts).adding(
                _find_abandoned_carts(visits.filter(is_closed), checkouts)
            ),
            lambda: prev_open_visits.emptied().adding(visits.filter(~is_closed)),
        )
        return [carts, open_visits, checkouts, late_events, watermark]

    def result(self) -> DataFrame:
        return self.carts.read()

    def _pieces(self, events: DataFrame) -> DataFrame:
        cookie_id = F.coalesce("anonymous_id", "user_id")
        keyed_events = events.withColumns(
            {"visitor_id": cookie_id, "event_timestamp": _clamped_event_time()}
        )
        return build_partial_sessions(
            drop_null_visitors(keyed_events), self.settings.session_gap, self.measures
        )


def _clamped_event_time() -> Column:
    return F.least("event_timestamp", "loaded_at")


def _extract_checkouts(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return form submissions and purchases, with one row per non-null anonymous ID or user ID."""
    form_submits = events.filter(F.col("event_type") == FORM_SUBMIT)
    checkouts = union_by_name(
        form_submits.withColumn("checked_out_at", _clamped_event_time()),
        purchases.withColumnRenamed("conversion_timestamp", "checked_out_at"),
    )
    shopper = F.explode(F.array_compact(F.array("anonymous_id", "user_id"))).alias(
        "shopper"
    )
    return checkouts.select(shopper, "checked_out_at").distinct()


def _find_abandoned_carts(visits: DataFrame, checkouts: TableVersion) -> DataFrame:
    """Return the visits whose last add-to-cart event is not followed by a checkout by their `due` time."""
    carts = visits.dropna(subset="last_cart_at")
    lookup_dates = carts.select(
        F.explode(
            F.sequence(calendar_date("last_cart_at"), calendar_date("due"))
        ).alias(CHECKOUTS_LAYOUT.time)
    )
    shopper = F.explode(F.array_compact(F.array("visitor_id", "login.user_id"))).alias(
        "shopper"
    )
    shopper_carts = carts.select(
        *SESSION_KEY, "due", shopper, F.col("last_cart_at").alias("at")
    )
    candidate_checkouts = checkouts.holding(lookup_dates).rows.withColumn(
        "at", F.col("checked_out_at")
    )
    next_checkouts = asof_join(
        shopper_carts,
        candidate_checkouts,
        ["shopper"],
        "at",
        ["checked_out_at"],
        "forward",
    )
    checked_out_carts = next_checkouts.filter(F.col("checked_out_at") <= F.col("due"))
    return carts.join(checked_out_carts, list(SESSION_KEY), "left_anti").withColumns(
        {
            "visitor_id": F.coalesce("login.user_id", "visitor_id"),
            "first_touch_campaign": F.col("opening.utm_campaign"),
        }
    )
