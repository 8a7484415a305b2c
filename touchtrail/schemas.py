"""Schemas for the input feeds and derived tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

STRING = StringType()
TIMESTAMP = TimestampNTZType()
DATE = DateType()
BOOLEAN = BooleanType()
LONG = LongType()
DOUBLE = DoubleType()
COST = DecimalType(10, 4)
VALUE = DecimalType(10, 2)
COST_TOTAL = DecimalType(38, 4)
VALUE_TOTAL = DecimalType(38, 2)


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """An input feed and the constraints of its landing table.

    Attributes:
        name: The feed's name, which is also the stem of its Parquet path.
        key: The primary key column of the landing table.
        time: The timestamp column used for retention.
        required: Columns that must be non-null; rows that violate this are rejected.
        restated: Whether a key may be redelivered with updated values; otherwise repeated keys are duplicates.
        declared: The declared schema. VARCHAR lengths are audited but not enforced, so strings are never truncated.
    """

    name: str
    key: str
    time: str
    required: tuple[str, ...]
    restated: bool
    declared: StructType

    @property
    def widths(self) -> dict[str, int]:
        """The declared maximum length of each VARCHAR column."""
        return {
            c.name: c.dataType.length
            for c in self.declared
            if isinstance(c.dataType, VarcharType)
        }

    @property
    def schema(self) -> StructType:
        """The schema used for reads and writes, with VARCHAR columns mapped to STRING."""
        widths = self.widths
        return make_schema(
            **{
                c.name: STRING if c.name in widths else c.dataType
                for c in self.declared
            }
        )


WEB_EVENTS = Feed(
    name="web_events",
    key="event_id",
    time="event_timestamp",
    required=("event_id", "event_timestamp"),
    restated=False,
    declared=make_schema(
        event_id=VarcharType(50),
        anonymous_id=VarcharType(50),
        user_id=VarcharType(50),
        session_id=VarcharType(50),
        event_timestamp=TIMESTAMP,
        event_type=VarcharType(50),
        page_url=STRING,
        page_title=VarcharType(200),
        referrer_url=STRING,
        utm_source=VarcharType(100),
        utm_medium=VarcharType(100),
        utm_campaign=VarcharType(100),
        utm_term=VarcharType(200),
        utm_content=VarcharType(200),
        device_type=VarcharType(20),
        browser=VarcharType(50),
        operating_system=VarcharType(50),
        geo_country=VarcharType(50),
        geo_city=VarcharType(100),
        ip_address=VarcharType(45),
        user_agent=STRING,
        loaded_at=TIMESTAMP,
    ),
)

AD_IMPRESSIONS = Feed(
    name="ad_impressions",
    key="impression_id",
    time="impression_timestamp",
    required=("impression_id", "campaign_id", "impression_timestamp"),
    restated=True,
    declared=make_schema(
        impression_id=VarcharType(50),
        anonymous_id=VarcharType(50),
        campaign_id=VarcharType(50),
        ad_group_id=VarcharType(50),
        ad_id=VarcharType(50),
        impression_timestamp=TIMESTAMP,
        ad_platform=VarcharType(30),
        ad_format=VarcharType(30),
        placement=VarcharType(100),
        impression_cost=COST,
        was_clicked=BOOLEAN,
        click_timestamp=TIMESTAMP,
        device_type=VarcharType(20),
        geo_country=VarcharType(50),
        loaded_at=TIMESTAMP,
    ),
)

CONVERSIONS = Feed(
    name="conversions",
    key="conversion_id",
    time="conversion_timestamp",
    required=("conversion_id", "conversion_timestamp"),
    restated=True,
    declared=make_schema(
        conversion_id=VarcharType(50),
        user_id=VarcharType(50),
        anonymous_id=VarcharType(50),
        conversion_timestamp=TIMESTAMP,
        conversion_type=VarcharType(50),
        conversion_value=VALUE,
        order_id=VarcharType(50),
        product_ids=ArrayType(STRING),
        source_session_id=VarcharType(50),
        loaded_at=TIMESTAMP,
    ),
)

FEEDS = (WEB_EVENTS, AD_IMPRESSIONS, CONVERSIONS)

AD_CAMPAIGNS_SCHEMA = make_schema(
    campaign_id=STRING,
    utm_campaign=STRING,
    ad_platform=STRING,
    ad_format=STRING,
    daily_budget=VALUE,
)

AD_HOLDOUTS_SCHEMA = make_schema(
    campaign_id=STRING, anonymous_id=STRING, withheld_at=TIMESTAMP
)

RAW_LINES_SCHEMA = make_schema(line_id=LONG, received_at=TIMESTAMP, body=STRING)

SESSIONS_SCHEMA = make_schema(
    session_id=STRING,
    visitor_id=STRING,
    user_id=STRING,
    session_number=LONG,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    session_duration_seconds=DOUBLE,
    event_count=LONG,
    unique_pages_viewed=LONG,
    first_touch_source=STRING,
    first_touch_medium=STRING,
    first_touch_campaign=STRING,
    landing_page_referrer=STRING,
    last_touch_source=STRING,
    last_touch_medium=STRING,
    last_touch_campaign=STRING,
    device_type=STRING,
    geo_country=STRING,
    engagement_level=STRING,
)

JOURNEYS_SCHEMA = make_schema(
    conversion_id=STRING,
    conversion_timestamp=TIMESTAMP,
    conversion_value=VALUE,
    session_id=STRING,
    session_start=TIMESTAMP,
    touchpoint_source=STRING,
    touchpoint_medium=STRING,
    touchpoint_campaign=STRING,
    device_type=STRING,
    engagement_level=STRING,
    touchpoint_position=LONG,
    total_touchpoints=LONG,
    days_before_conversion=DOUBLE,
    ad_impressions_count=LONG,
    ad_cost_at_touchpoint=COST_TOTAL,
    first_touch_value=DOUBLE,
    last_touch_value=DOUBLE,
    linear_attribution_value=DOUBLE,
    time_decay_value=DOUBLE,
    position_based_value=DOUBLE,
    touchpoint_role=STRING,
)

CAMPAIGN_REPORT_SCHEMA = make_schema(
    campaign_name=STRING,
    source=STRING,
    medium=STRING,
    total_sessions=LONG,
    unique_visitors=LONG,
    avg_session_duration=DOUBLE,
    high_engagement_sessions=LONG,
    total_conversions=LONG,
    total_touchpoints=LONG,
    conversion_rate_pct=DOUBLE,
    total_ad_spend=COST_TOTAL,
    cost_per_conversion=DOUBLE,
    first_touch_revenue=DOUBLE,
    last_touch_revenue=DOUBLE,
    linear_attribution_revenue=DOUBLE,
    time_decay_revenue=DOUBLE,
    position_based_revenue=DOUBLE,
    roi_pct_linear=DOUBLE,
    roi_pct_time_decay=DOUBLE,
    roas_linear=DOUBLE,
    avg_touchpoints_per_conversion=DOUBLE,
    avg_days_to_conversion=DOUBLE,
    acquisition_touchpoints=LONG,
    nurture_touchpoints=LONG,
    conversion_touchpoints=LONG,
    performance_tier=STRING,
    report_generated_at=TIMESTAMP,
)
