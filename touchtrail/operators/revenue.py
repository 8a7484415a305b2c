"""Attributed revenue reports and reconciliation against booked revenue and billed spend."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchtrail.functions.credit import (
    LINEAR,
    MODELS,
    POSITION_BASED,
    TIME_DECAY,
    is_last_touch,
    is_first_touch,
)
from touchtrail.functions.metrics import (
    sum_cost,
    safe_divide,
    sum_attributed_revenue,
    total,
    sum_conversion_value,
)
from touchtrail.functions.text import is_non_empty
from touchtrail.functions.times import DAY, calendar_date, days_between, start_of_week
from touchtrail.operators.campaigns import REPORT_KEY
from touchtrail.operators.joins import union_by_name
from touchtrail.operators.journeys import (
    TOUCHPOINT_RENAMES,
    credit_touchpoints,
    join_impressions_to_sessions,
)
from touchtrail.operators.outlines import summarize_journeys, with_later_conversions
from touchtrail.operators.sessions import FIRST_TOUCH_COLUMNS, SESSION_INTERVAL_COLUMNS
from touchtrail.runtime import materialize
from touchtrail.schemas import LONG, VALUE_TOTAL
from touchtrail.settings import Settings


def compare_models(journeys: DataFrame, settings: Settings) -> DataFrame:
    """Compute revenue, conversions, revenue share and ratio to last touch by source, medium and model.

    Denominators are summed as decimals so that refunds can offset sales exactly, without floating-point error.
    """
    value = F.col("conversion_value")
    channel_totals = materialize(
        journeys.withColumnsRenamed(REPORT_KEY)
        .groupBy("source", "medium")
        .agg(
            *sum_attributed_revenue(),
            *[F.sum(model.share).alias(model.share) for model in MODELS],
            total(F.when(is_last_touch(), value)).alias("closed"),
            total(F.when(is_last_touch() & _has_two_touchpoints(), value)).alias(
                "closed_in_two"
            ),
        )
    )
    middle_weight = Decimal(str(settings.position_weights[1]))
    grand_totals = channel_totals.agg(
        F.struct(
            F.sum("closed").alias("value"),
            (F.sum("closed_in_two") * middle_weight).alias("shortfall"),
        )
    )
    model_metrics = [
        F.struct(
            F.lit(model.name).alias("model"),
            F.col(model.revenue).alias("revenue"),
            F.col(model.share).alias("credited_conversions"),
            safe_divide(
                model.revenue,
                F.col("overall.value")
                - (F.col("overall.shortfall") if model is POSITION_BASED else 0),
            ).alias("revenue_share"),
            safe_divide(model.revenue, "closed").alias("ratio_to_last_touch"),
        )
        for model in MODELS
    ]
    return channel_totals.withColumn("overall", grand_totals.scalar()).select(
        "source", "medium", F.inline(F.array(model_metrics))
    )


def reconcile_revenue(
    conversions: DataFrame, journeys: DataFrame, settings: Settings
) -> DataFrame:
    """Reconcile daily booked revenue with unattributed revenue and the revenue shown in the campaign report."""
    conversion_date = calendar_date("conversion_timestamp").alias("conversion_date")
    value = F.col("conversion_value")
    booked = conversions.select(
        conversion_date, F.lit(1).alias("booked"), value.alias("booked_value")
    )
    is_reported = is_non_empty("touchpoint_campaign") & (
        F.sum("spend").over(Window.partitionBy(*REPORT_KEY)) > 0
    )
    attributed = (
        journeys.groupBy(conversion_date, *REPORT_KEY)
        .agg(
            F.count_if(is_first_touch()).alias("attributed"),
            F.sum(F.when(is_first_touch(), value)).alias("attributed_value"),
            F.sum(F.when(is_first_touch() & _has_two_touchpoints(), value)).alias(
                "two_touch_value"
            ),
            F.sum("ad_cost_at_touchpoint").alias("spend"),
            *[F.sum(model.value).alias(model.value) for model in MODELS],
        )
        .withColumn("reported_value", F.when(is_reported, F.col(LINEAR.value)))
    )
    return (
        union_by_name(booked, attributed)
        .groupBy("conversion_date")
        .agg(
            total("booked").alias("conversions"),
            sum_conversion_value("booked_value").alias("booked_value"),
            (total("booked") - total("attributed")).alias("unattributed_conversions"),
            (total("booked_value") - total("attributed_value"))
            .cast(VALUE_TOTAL)
            .alias("unattributed_value"),
            *sum_attributed_revenue(),
            (total("two_touch_value") * settings.position_weights[1]).alias(
                "two_touch_shortfall"
            ),
            total("reported_value").alias("reported_linear_revenue"),
        )
    )


def reconcile_spend(
    impressions: DataFrame,
    sessions: DataFrame,
    conversions: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Reconcile each campaign's billed spend with its journey spend, counted both once and per conversion."""
    enriched_sessions = with_later_conversions(sessions, conversions, settings.lookback)
    costs = impressions.select(
        "campaign_id", "anonymous_id", "impression_timestamp", "impression_cost"
    )
    cost = F.col("impression_cost")
    return (
        join_impressions_to_sessions(
            costs,
            enriched_sessions.select(*SESSION_INTERVAL_COLUMNS, "conversions"),
            "left",
        )
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("impressions"),
            sum_cost(cost).alias("billed_spend"),
            sum_cost(F.when(F.col("session_start").isNotNull(), cost)).alias(
                "in_session_spend"
            ),
            sum_cost(F.when(F.col("conversions") > 0, cost)).alias(
                "journey_spend_once"
            ),
            sum_cost(cost * F.col("conversions")).alias("journey_spend_charged"),
        )
    )


def cube_revenue(journeys: DataFrame) -> DataFrame:
    """Build a cube of totals and exact distinct counts over week, medium and device.

    Distinct aggregates in a cube would expand each journey row 24 times. However, a conversion has only one
    week, and a session only one medium and device. Each is therefore flagged once per combination of the
    dimensions it can vary in, and the cube only has to sum the flags.
    """
    dimensions = ["week_start", "medium", "device_type"]
    df = journeys.withColumns(
        {
            "week_start": start_of_week("conversion_timestamp"),
            "medium": F.col("touchpoint_medium"),
        }
    )
    # Keyed by the two low bits of the grouping ID: 2 if medium is rolled up, 1 if device is.
    grouping_sets = {
        0: ["medium", "device_type"],
        1: ["medium"],
        2: ["device_type"],
        3: [],
    }
    conversions = (
        df.groupBy("conversion_id", *dimensions)
        .agg(
            F.count("*").alias("touchpoints"),
            *[F.sum(model.value).alias(model.value) for model in MODELS],
        )
        .withColumn(
            "conversion_marks",
            F.array(
                [
                    _flag_one_row_per_key("conversion_id", *cols)
                    for cols in grouping_sets.values()
                ]
            ),
        )
    )
    sessions = (
        df.select("session_id", *dimensions)
        .distinct()
        .withColumn(
            "session_marks", F.array(F.lit(1), _flag_one_row_per_key("session_id"))
        )
    )
    pre_aggregated = (
        union_by_name(conversions, sessions)
        .groupBy(dimensions)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("touchpoints", *(model.value for model in MODELS))
            ],
            _elementwise_sum("conversion_marks", len(grouping_sets)).alias(
                "conversion_marks"
            ),
            _elementwise_sum("session_marks", 2).alias("session_marks"),
        )
    )
    grouping_id = F.grouping_id().cast("int")
    cube = pre_aggregated.cube(dimensions).agg(
        grouping_id.cast(LONG).alias("rolled_up"),
        F.sum("touchpoints").alias("touchpoints"),
        _elementwise_sum("conversion_marks", len(grouping_sets))[
            grouping_id.bitwiseAND(3)
        ].alias("conversions"),
        _elementwise_sum("session_marks", 2)[F.shiftright(grouping_id, 2)].alias(
            "sessions"
        ),
        *sum_attributed_revenue(),
    )
    return cube.select(
        "rolled_up", *[name for name in cube.columns if name != "rolled_up"]
    )


def compare_lookbacks(
    touchpoints: DataFrame, lookback_days: Sequence[int], settings: Settings
) -> DataFrame:
    """Compare attribution by medium across lookback windows; `touchpoints` must be matched using the longest.

    Touchpoints are shuffled once, before being exploded to one row per lookback window they fall in.
    """
    in_lookback = F.col("session_start") >= F.col("conversion_timestamp") - F.col(
        "lookback_days"
    ) * F.lit(DAY)
    exploded = (
        touchpoints.repartition("conversion_id")
        .withColumn(
            "lookback_days",
            F.explode(F.lit(sorted(set(lookback_days))).cast("array<bigint>")),
        )
        .filter(in_lookback)
    )
    return (
        credit_touchpoints(
            exploded, settings, journey_key=("conversion_id", "lookback_days")
        )
        .groupBy("lookback_days", F.col("touchpoint_medium").alias("medium"))
        .agg(
            F.count("*").alias("touchpoints"),
            F.count_distinct("conversion_id").alias("conversions"),
            *sum_attributed_revenue(),
        )
    )


def get_last_campaign_touchpoints(
    conversions: DataFrame, sessions: DataFrame, settings: Settings
) -> DataFrame:
    """Return each conversion with its last campaign touchpoint, falling back to its last touchpoint overall."""
    summaries = summarize_journeys(
        conversions,
        sessions.filter(is_non_empty("first_touch_campaign")),
        settings,
        FIRST_TOUCH_COLUMNS,
    )
    with_campaign_touch = materialize(
        summaries.select(*conversions.columns, F.col("last_touchpoint").alias("tagged"))
    )
    touchpoint = F.coalesce("tagged", "last_touchpoint")
    has_campaign = F.col("tagged").isNotNull()
    is_attributed = touchpoint.isNotNull()
    return summarize_journeys(
        with_campaign_touch, sessions, settings, FIRST_TOUCH_COLUMNS, after="tagged"
    ).select(
        "conversion_id",
        "conversion_value",
        F.when(has_campaign, "campaign")
        .when(is_attributed, "no_campaign")
        .otherwise("unattributed")
        .alias("basis"),
        touchpoint["session_id"].alias("session_id"),
        *[
            touchpoint[name].alias(output_name)
            for name, output_name in TOUCHPOINT_RENAMES.items()
        ],
        days_between(touchpoint["session_start"], "conversion_timestamp").alias(
            "days_before_conversion"
        ),
        F.when(has_campaign, F.col("total_touchpoints"))
        .when(is_attributed, 0)
        .alias("skipped_touchpoints"),
    )


def attribute_revenue_by_product(
    conversions: DataFrame, journeys: DataFrame
) -> DataFrame:
    """Attribute revenue by product and campaign, splitting each order's credit evenly across its items.

    Both sides are pre-aggregated per conversion so that the join does not fan out a long journey for each item.
    """
    items = F.array_compact("product_ids")
    products = (
        conversions.select(
            "conversion_id",
            F.size(items).alias("items"),
            F.explode(items).alias("product_id"),
        )
        .groupBy("conversion_id", "product_id", "items")
        .agg(F.count("*").alias("units"))
    )
    campaigns = journeys.groupBy(
        "conversion_id", F.col("touchpoint_campaign").alias("campaign_name")
    ).agg(
        *[
            F.sum(name).alias(name)
            for name in (LINEAR.share, LINEAR.value, TIME_DECAY.value)
        ]
    )
    product_share = F.col("units") / F.col("items")
    return (
        products.join(campaigns, "conversion_id")
        .groupBy("product_id", "campaign_name")
        .agg(
            F.count("*").alias("conversions"),
            F.sum(F.col("units") * F.col(LINEAR.share)).alias("credited_units"),
            total(product_share * F.col(LINEAR.value)).alias("linear_revenue"),
            total(product_share * F.col(TIME_DECAY.value)).alias("time_decay_revenue"),
        )
    )


def get_top_keywords(
    sessions: DataFrame, conversions: DataFrame, top_n: int, settings: Settings
) -> DataFrame:
    """Return the `top_n` entry keywords per campaign, ranked by last-touch revenue."""
    keyword = F.col("entry_keyword").alias("keyword")
    visits = sessions.select(
        F.col("first_touch_campaign").alias("campaign_name"),
        keyword,
        F.lit(1).alias("visit"),
    )
    last_touches = summarize_journeys(
        conversions, sessions, settings, ["first_touch_campaign", "entry_keyword"]
    ).select(
        F.col("last_touchpoint.first_touch_campaign").alias("campaign_name"),
        F.col("last_touchpoint.entry_keyword").alias("keyword"),
        "conversion_id",
        "conversion_value",
    )
    rank_window = Window.partitionBy("campaign_name").orderBy(
        F.desc("last_touch_revenue"), F.desc("sessions"), "keyword"
    )
    return (
        union_by_name(visits, last_touches)
        .filter(is_non_empty("campaign_name") & is_non_empty("keyword"))
        .groupBy("campaign_name", "keyword")
        .agg(
            F.count("visit").alias("sessions"),
            F.count("conversion_id").alias("conversions"),
            sum_conversion_value("conversion_value").alias("last_touch_revenue"),
        )
        .withColumn("keyword_rank", F.row_number().over(rank_window))
        .filter(F.col("keyword_rank") <= top_n)
        .withColumn("keyword_rank", F.col("keyword_rank").cast(LONG))
        .select(
            "campaign_name",
            "keyword_rank",
            "keyword",
            "sessions",
            "conversions",
            "last_touch_revenue",
        )
    )


def _has_two_touchpoints() -> Column:
    return F.col("total_touchpoints") == 2


def _flag_one_row_per_key(*keys: str) -> Column:
    """Return 1 for one arbitrary row per combination of `keys`, and 0 for the rest."""
    return (F.row_number().over(Window.partitionBy(*keys).orderBy(keys[0])) == 1).cast(
        "int"
    )


def _elementwise_sum(array_col: str, length: int) -> Column:
    return F.array([F.sum(F.col(array_col)[index]) for index in range(length)])
