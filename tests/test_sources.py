"""Test feed ingestion and raw line parsing. The malformed lines in this module are synthetic test data."""

from __future__ import annotations

import csv
import json
import re
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    BASE_TIME,
    time_at,
    make_df,
    make_impression,
    make_impressions_df,
)
from tests.comparing import index_by_key, collect_records
from touchtrail.plans.loads import ad_export_csv_ingest, collector_json_ingest
from touchtrail.schemas import AD_IMPRESSIONS, RAW_LINES_SCHEMA, WEB_EVENTS
from touchtrail.sources.feeds import SchemaMismatchError, conform_feed
from touchtrail.sources.lines import (
    IngestTables,
    parse_ad_export_lines,
    parse_collector_lines,
)


def parse_strict_timestamp(text: object, separator: str) -> datetime:
    pattern = r"\d{4}-\d\d-\d\d" + separator + r"\d\d:\d\d:\d\d(\.\d{1,6})?"
    if not isinstance(text, str) or not re.fullmatch(pattern, text):
        raise ValueError(text)
    return datetime.fromisoformat(text)


def strict_cost(text: str) -> Decimal:
    if not re.fullmatch(r"-?\d{1,6}(\.\d{1,4})?", text):
        raise ValueError(text)
    return Decimal(text)


def read_json_line(body: str | None, received_at: datetime) -> tuple[str, dict]:
    try:
        fields = json.loads(body or "")
    except ValueError:
        return "malformed", {}
    if not isinstance(fields, dict):
        return "malformed", {}
    try:
        timestamps = {
            name: parse_strict_timestamp(fields[name], "T")
            for name in ("event_timestamp", "loaded_at")
            if fields.get(name) is not None
        }
    except ValueError:
        return "bad_value", {}
    if any(fields.get(name) is None for name in WEB_EVENTS.required):
        return "missing_required", {}
    return "accepted", {"loaded_at": received_at} | fields | timestamps


def read_csv_line(body: str | None, received_at: datetime) -> tuple[str, dict]:
    raw_values = next(csv.reader([body or ""]))
    if len(raw_values) != 14:
        return "malformed", {}
    if raw_values[0] == "impression_id":
        return "header", {}
    parsers = {
        "impression_timestamp": lambda text: parse_strict_timestamp(text, " "),
        "click_timestamp": lambda text: parse_strict_timestamp(text, " "),
        "impression_cost": strict_cost,
        "was_clicked": lambda text: bool(["false", "true"].index(text.lower())),
    }
    try:
        fields = {
            name: parsers.get(name, str)(text)
            for name, text in zip(AD_IMPRESSIONS.schema.names, raw_values)
            if text
        }
    except ValueError:
        return "bad_value", {}
    if not fields.keys() >= set(AD_IMPRESSIONS.required):
        return "missing_required", {}
    return "accepted", {"was_clicked": False, "loaded_at": received_at} | fields


def assert_matches_reference_parser(
    read_line, feed, lines: list[dict], parsed_df
) -> None:
    actual = index_by_key(
        parsed_df.select("line_id", "status", *feed.schema.names), "line_id"
    )
    assert len(actual) == len(lines)
    for line in lines:
        status, fields = read_line(line["body"], line["received_at"])
        expected = {"line_id": line["line_id"], "status": status} | {
            name: fields.get(name) for name in feed.schema.names
        }
        assert actual[line["line_id"]] == expected, line["body"]


def make_raw_lines(bodies: list[str | None]) -> list[dict]:
    return [
        {"line_id": line_id, "received_at": BASE_TIME, "body": body}
        for line_id, body in enumerate(bodies)
    ]


EDGE_CASE_TIMESTAMPS = [
    "2024-03-10_02:30:00",
    "2024-02-29_23:59:59.999999",
    "2024-03-05_09:30:00.5",
    "2023-02-29_09:30:00",
    "2024-03-05_24:00:00",
    "2024-03-05_09:30:60",
    "2024-03-05_09:30:00.1234567",
    "2024-03-05_09:30:00.",
    "2024-03-05_09:30:00Z",
    "2024-03-05_09:30:00 ",
    "2024-3-5_09:30:00",
    "0000-01-01_00:00:00",
    "2024-03-05",
    "",
]


def test_json_edge_cases_match_reference_parser(spark):
    valid_event = {"event_id": "e", "event_timestamp": "2024-03-05T09:30:00"}
    payloads = [
        {},
        valid_event,
        valid_event | {"event_id": ""},
        valid_event | {"event_id": None},
        valid_event | {"loaded_at": None},
        valid_event | {"page_title": ' "é\U0001f600"\n', "utm_term": ""},
        valid_event
        | {
            "context": {"loaded_at": "soon", "user_id": "nested"},
            "USER_ID": "other case",
        },
        {"loaded_at": "pending"},
        *[
            valid_event | {"event_timestamp": value}
            for value in (None, 1709631000, True, [], {}, "2024-03-05T09:30:00\n")
        ],
        *[
            valid_event | {"loaded_at": timestamp.replace("_", "T")}
            for timestamp in EDGE_CASE_TIMESTAMPS
        ],
    ]
    line = json.dumps(valid_event)
    edge_case_bodies = [
        None,
        "",
        " ",
        "null",
        "17",
        '"text"',
        f"[{line}]",
        line[:-1],
        line[:20],
        f"{line[:-1]},}}",
        f" {line} ",
    ]
    lines = make_raw_lines([*map(json.dumps, payloads), *edge_case_bodies])
    assert_matches_reference_parser(
        read_json_line,
        WEB_EVENTS,
        lines,
        parse_collector_lines(make_df(spark, RAW_LINES_SCHEMA, lines)),
    )


def test_csv_edge_cases_match_reference_parser(spark):
    columns = AD_IMPRESSIONS.schema.names[:14]

    def make_line(**overrides: str) -> str:
        fields = {
            "impression_id": "i",
            "campaign_id": "k",
            "impression_timestamp": "2024-03-05 09:30:00",
        } | overrides
        return ",".join(fields.get(name, "") for name in columns)

    lines = make_raw_lines(
        [
            *[
                None,
                "",
                " ",
                ",".join(columns),
                "impression_id,short",
                make_line(),
                make_line() + ",",
                make_line()[:-1],
                "," * 13,
            ],
            *[
                make_line(impression_id=text)
                for text in ("", '""', '"impression_id"', "#i", " ")
            ],
            *[
                make_line(placement=text)
                for text in (
                    '"a, ""b"" c"',
                    " padded ",
                    "back\\slash",
                    '"\\"',
                    "null",
                    "\\N",
                )
            ],
            *[
                make_line(was_clicked=text)
                for text in ("TRUE", "False", '"true"', "yes", "1", "true ")
            ],
            *[
                make_line(impression_cost=text)
                for text in (
                    "-0.5",
                    "999999.9999",
                    "1000000",
                    "1.23456",
                    ".5",
                    "1e2",
                    "+1",
                )
            ],
            *[
                make_line(click_timestamp=timestamp.replace("_", " "))
                for timestamp in EDGE_CASE_TIMESTAMPS
            ],
            make_line(campaign_id="", impression_cost="n/a"),
        ]
    )
    assert_matches_reference_parser(
        read_csv_line,
        AD_IMPRESSIONS,
        lines,
        parse_ad_export_lines(make_df(spark, RAW_LINES_SCHEMA, lines)),
    )


@pytest.mark.parametrize(
    ("ingest", "name", "read_line", "feed"),
    [
        (collector_json_ingest, "collector_lines", read_json_line, WEB_EVENTS),
        (ad_export_csv_ingest, "ad_export_lines", read_csv_line, AD_IMPRESSIONS),
    ],
)
def test_sample_lines_are_stored_or_quarantined(
    spark, sample_feeds, tmp_path, ingest, name, read_line, feed
):
    lines = pq.read_table(f"{sample_feeds}/{name}.parquet").to_pylist()
    assert_matches_reference_parser(
        read_line, feed, lines, ingest(spark, sample_feeds, target=str(tmp_path))
    )
    classified_lines = {
        line["line_id"]: line | {"reason": read_line(line["body"], BASE_TIME)[0]}
        for line in lines
    }
    quarantined = index_by_key(
        IngestTables(spark, f"{tmp_path}/{name}", feed).quarantine.read(), "line_id"
    )
    assert quarantined == {
        line_id: line
        for line_id, line in classified_lines.items()
        if line["reason"] != "accepted"
    }


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = make_impressions_df(spark, [make_impression(time_at())])
    (unchanged_row,) = collect_records(
        conform_feed(df, AD_IMPRESSIONS, date(2024, 5, 2))
    )
    (defaulted_row,) = collect_records(
        conform_feed(
            df.drop("was_clicked", "loaded_at"), AD_IMPRESSIONS, date(2024, 5, 2)
        )
    )
    assert (unchanged_row["was_clicked"], unchanged_row["loaded_at"]) == (None, None)
    assert (defaulted_row["was_clicked"], defaulted_row["loaded_at"]) == (
        False,
        datetime(2024, 5, 2),
    )


def test_columns_are_resolved_by_name(spark):
    df = make_impressions_df(spark, [make_impression(time_at())])
    reordered_df = df.select(F.lit("extra"), *reversed(df.columns))
    widened_df = reordered_df.withColumn(
        "impression_cost", F.col("impression_cost").cast("decimal(20,4)")
    )
    assert conform_feed(widened_df, AD_IMPRESSIONS, BASE_TIME).dtypes == df.dtypes


def test_all_schema_mismatches_are_reported_in_one_error(spark):
    invalid_df = (
        make_impressions_df(spark, [])
        .drop("ad_id")
        .withColumn("impression_cost", F.lit("free"))
    )
    with pytest.raises(
        SchemaMismatchError, match="ad_id is absent; impression_cost is string"
    ):
        conform_feed(invalid_df, AD_IMPRESSIONS, BASE_TIME)
