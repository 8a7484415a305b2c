"""Builders for small test feeds. All IDs, addresses and tags are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchtrail.schemas import (
    AD_CAMPAIGNS_SCHEMA,
    AD_IMPRESSIONS,
    CONVERSIONS,
    RAW_LINES_SCHEMA,
    WEB_EVENTS,
)

BASE_TIME = datetime(2024, 5, 1, 12)
MICROSECOND = timedelta(microseconds=1)

_id_counter = count()


def time_at(**offset: float) -> datetime:
    """Return `BASE_TIME` (noon on 2024-05-01) plus the given offset."""
    return BASE_TIME + timedelta(**offset)


def make_event(time: datetime | None, cookie: str | None = "c1", **columns) -> dict:
    return {
        "event_id": f"e{next(_id_counter):07d}",
        "event_timestamp": time,
        "anonymous_id": cookie,
        **columns,
    }


def make_impression(
    time: datetime | None, cookie: str | None = "c1", cost: str | None = "1", **columns
) -> dict:
    return {
        "impression_id": f"i{next(_id_counter):07d}",
        "impression_timestamp": time,
        "anonymous_id": cookie,
        "campaign_id": "k1",
        "impression_cost": cost and Decimal(cost),
        **columns,
    }


def make_conversion(
    time: datetime | None,
    cookie: str | None = "c1",
    value: str | None = "100",
    **columns,
) -> dict:
    return {
        "conversion_id": f"v{next(_id_counter):07d}",
        "conversion_timestamp": time,
        "anonymous_id": cookie,
        "conversion_value": value and Decimal(value),
        **columns,
    }


def make_df(spark: SparkSession, schema: StructType, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(_make_arrow_table(schema, rows), schema)


def make_events_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return make_df(spark, WEB_EVENTS.schema, rows)


def make_impressions_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return make_df(spark, AD_IMPRESSIONS.schema, rows)


def make_conversions_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return make_df(spark, CONVERSIONS.schema, rows)


def write_feeds(output_dir: Path, **rows_by_feed: Sequence[dict]) -> str:
    """Write each input feed as a Parquet file. Feeds not in `rows_by_feed` are written with no rows."""
    schemas = {
        **{
            feed.name: feed.schema for feed in (WEB_EVENTS, AD_IMPRESSIONS, CONVERSIONS)
        },
        "ad_campaigns": AD_CAMPAIGNS_SCHEMA,
        "collector_lines": RAW_LINES_SCHEMA,
        "ad_export_lines": RAW_LINES_SCHEMA,
    }
    for name, schema in schemas.items():
        write_parquet(
            output_dir / f"{name}.parquet", schema, rows_by_feed.get(name, [])
        )
    return str(output_dir)


def write_parquet(path: Path, schema: StructType, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(schema, rows), path)


def make_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate random feeds with a high proportion of edge cases.

    The data is skewed: one cookie has about a third of the rows. Timestamps fall on a five-minute grid with
    one microsecond of jitter, producing many ties and boundary values. The feeds include null and empty IDs, IDs
    shared by cookies and accounts, duplicate rows, and restatements of any field, including timestamp and identity.
    """
    rng = random.Random(seed)
    cookies = [
        None,
        "",
        "u1",
        "\U0001f600",
        "\uff5e",
        *(f"c{n}" for n in range(15)),
        *["kiosk"] * 10,
    ]
    user_ids = ["", "u1", "c1", *(f"u{n}" for n in range(2, 8))]
    utm_tags = [
        None,
        None,
        "",
        " ",
        "spring",
        "Spring",
        "spring ",
        "été",
        "e\u0301te\u0301",
        "a > b",
    ]
    mediums = [
        None,
        "",
        "(none)",
        "cpc",
        "cpc",
        "CPC",
        "email",
        "video",
        "social",
        "organic",
        "display",
        "partner",
    ]
    urls = [
        None,
        "",
        "/",
        "/a",
        "/a/",
        "/a?x=1#y",
        "/a#y?x",
        "/b?utm_campaign=spring&utm_medium=CPC",
        "/\nc",
    ]
    days = [
        (2, 18),
        (2, 19),
        (2, 25),
        (2, 26),
        (3, 10),
        (3, 11),
        (4, 20),
        (4, 26),
        (5, 4),
        (5, 12),
        (5, 13),
    ]
    days += [(5, 19), (5, 20), (5, 25), (5, 26), (5, 27), (9, 30)]

    def random_timestamp() -> datetime | None:
        if rng.random() < 0.03:
            return rng.choice([None, datetime(2000, 1, 1)])
        grid_time = datetime(2024, *rng.choice(days)) + timedelta(
            minutes=5 * rng.randint(-8, 40)
        )
        return grid_time + rng.choice([-1, 0, 0, 0, 1]) * MICROSECOND

    def random_load_time(event_time: datetime | None) -> datetime | None:
        delay = timedelta(
            minutes=rng.choice([-300, 0, 1, 30, 31, 60 * 24 * 8, 60 * 24 * 70])
        )
        return None if event_time is None or rng.random() < 0.1 else event_time + delay

    def random_identity() -> dict:
        cookie = (
            rng.choice(cookies) if rng.random() < 0.85 else f"rare{rng.randrange(60)}"
        )
        is_logged_in = (
            cookie in (None, "", "u1", "c1", "c2", "c3", "kiosk") and rng.random() < 0.3
        )
        return {
            "anonymous_id": cookie,
            "user_id": rng.choice(user_ids) if is_logged_in else None,
        }

    def random_event() -> dict:
        return {
            **random_identity(),
            "event_timestamp": random_timestamp(),
            "event_type": rng.choice(
                [
                    None,
                    "page_view",
                    "page_view",
                    "click",
                    "form_submit",
                    "Click",
                    "add_to_cart",
                ]
            ),
            "page_url": rng.choice(urls),
            "page_title": rng.choice(
                [None, "x" * 200, "\U0001f600" * 200, "x" * 200 + " "]
            ),
            "referrer_url": rng.choice(urls),
            "utm_source": rng.choice(utm_tags[:5]),
            "utm_medium": rng.choice(mediums),
            "utm_campaign": rng.choice(utm_tags),
            "utm_term": rng.choice([*utm_tags, "\U0001f600", "\uff5e"]),
            "device_type": rng.choice(
                [None, "", "mobile", "desktop", "\U0001f600", "\uff5e"]
            ),
            "geo_city": rng.choice([None, "North", "South"]),
            "ip_address": rng.choice([None, "", *(f"192.0.2.{n}" for n in range(12))]),
        }

    def random_impression() -> dict:
        impression_time = random_timestamp()
        return {
            "anonymous_id": random_identity()["anonymous_id"],
            "campaign_id": rng.choice(
                [None, "", "k1", "k1", "k1", "k2", "k3", "unlisted"]
            ),
            "ad_group_id": rng.choice([None, "g1"]),
            "ad_id": rng.choice([None, "a1", "a2"]),
            "impression_timestamp": impression_time,
            "ad_platform": rng.choice([None, "", "p1", "p2"]),
            "ad_format": rng.choice([None, "video", "search"]),
            "impression_cost": rng.choice(
                [None, *map(Decimal, ["0", "-0.5", "999999.9999", *["0.3"] * 9])]
            ),
            "was_clicked": rng.choice([None, True, False, False]),
            "click_timestamp": rng.choice([None, impression_time, random_timestamp()]),
        }

    def random_conversion() -> dict:
        return {
            **random_identity(),
            "conversion_timestamp": random_timestamp(),
            "conversion_type": rng.choice([None, "purchase", "lead"]),
            "conversion_value": rng.choice(
                [None, Decimal(0), Decimal(-17), Decimal("19.99"), Decimal("4321.01")]
            ),
            "order_id": rng.choice([None, "o1"]),
            "product_ids": rng.choice(
                [None, [], [None], ["a"], ["a", None, "", "a", "b"]]
            ),
        }

    def generate_feed(
        key_col: str, make_row, n_keys: int, max_versions: int
    ) -> list[dict]:
        rows = []
        for key_index in rng.sample(range(n_keys), n_keys):
            row, versions = make_row(), {}
            for _ in range(rng.choice([1, 1, max_versions])):
                loaded_at = random_load_time(
                    next(
                        value
                        for name, value in row.items()
                        if name.endswith("_timestamp")
                    )
                )
                versions[loaded_at] = {
                    **row,
                    key_col: f"{key_col[0]}{key_index}",
                    "loaded_at": loaded_at,
                }
                row = {
                    name: value if rng.random() < 0.3 else row[name]
                    for name, value in make_row().items()
                }
            rows += list(versions.values()) * rng.choice([1, 1, 1, 3])
        rng.shuffle(rows)
        return rows

    return {
        "web_events": generate_feed("event_id", random_event, 1500, 1),
        "ad_impressions": generate_feed("impression_id", random_impression, 900, 3),
        "conversions": generate_feed("conversion_id", random_conversion, 120, 3),
        "ad_campaigns": [
            {
                "campaign_id": "k1",
                "utm_campaign": "spring",
                "ad_format": "video",
                "daily_budget": Decimal(3),
            },
            {
                "campaign_id": "k2",
                "utm_campaign": "spring",
                "ad_format": "video",
                "daily_budget": None,
            },
            {
                "campaign_id": "k3",
                "utm_campaign": None,
                "ad_format": "video",
                "daily_budget": Decimal(0),
            },
            {
                "campaign_id": "",
                "utm_campaign": "",
                "ad_format": None,
                "daily_budget": Decimal("0.9"),
            },
            {
                "campaign_id": "idle",
                "utm_campaign": " ",
                "ad_format": "video",
                "daily_budget": Decimal(1),
            },
        ],
    }


def _make_arrow_table(schema: StructType, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))
