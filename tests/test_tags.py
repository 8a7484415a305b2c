from __future__ import annotations

import re
from collections import Counter
from urllib.parse import unquote_to_bytes

from tests.builders import make_df
from tests.comparing import index_by_key, run_reference_sql, collect_records
from touchtrail.functions.text import query_parameter, decode_url_or_original
from touchtrail.operators.site import AUDITED_TAGS
from touchtrail.plans.sessions import utm_tag_audit
from touchtrail.schemas import STRING, make_schema


def extract_url_tag(url: str | None, tag: str) -> str:
    query_params = (url or "").partition("#")[0].partition("?")[2].split("&")
    raw_value = next(
        (
            param.partition("=")[2]
            for param in query_params
            if param.startswith(f"{tag}=")
        ),
        "",
    )
    if re.search("%(?![0-9A-Fa-f]{2})", raw_value):
        return raw_value
    try:
        return unquote_to_bytes(raw_value.replace("+", " ")).decode()
    except UnicodeDecodeError:
        return raw_value


def classify_tag_match(column_value: str | None, url_value: str) -> str:
    if not column_value or not url_value:
        return (
            "column_only" if column_value else "url_only" if url_value else "untagged"
        )
    if column_value == url_value:
        return "equal"
    return (
        "spelling"
        if column_value.strip(" ").encode().lower()
        == url_value.strip(" ").encode().lower()
        else "different"
    )


def test_extracts_and_decodes_tags_from_edge_case_urls(spark):
    # Synthetic URLs, some of them deliberately malformed.
    values = [
        "a+b%20c%2B",
        "%C3%A9",
        "é%c3%a9",
        "%C3",
        "%C3+%A9",
        "100%+",
        "%2",
        "%zz",
        "%+1",
        "%-0",
        "%ED%A0%80",
    ]
    values += [
        "%EF%BF%BD",
        "\ufffd+%41",
        "%E2%EF%BF%BD",
        "%F0%9F%98%80",
        "%2541",
        "a=b?c",
        "line\nbreak",
        "",
    ]
    urls = [f"/?t={value}&t=second#t=fragment" for value in values]
    urls += [
        "/",
        "/&t=1",
        "/#?t=1",
        "/?xt=1&T=2&t&t=3",
        "/?x=?t=1",
        "/??t=1",
        "/?&&t=1",
        "/?" + "x=1&" * 5000 + "t=1",
    ]
    urls_df = make_df(spark, make_schema(url=STRING), [{"url": url} for url in urls])
    actual = index_by_key(
        urls_df.withColumn(
            "value", decode_url_or_original(query_parameter("url", "t"))
        ),
        "url",
    )
    assert {url: row["value"] for url, row in actual.items()} == {
        url: extract_url_tag(url, "t") for url in urls
    }


def test_utm_tag_audit_matches_reference_on_sample_events(spark, sample_feeds):
    expected = Counter(
        (
            row["event_timestamp"].date(),
            tag,
            classify_tag_match(row[tag], extract_url_tag(row["page_url"], tag)),
        )
        for row in collect_records(
            run_reference_sql("landing_web_events", sample_feeds)
        )
        for tag in AUDITED_TAGS
    )
    actual = index_by_key(
        utm_tag_audit(spark, sample_feeds), "event_date", "tag", "status"
    )
    assert {key: row["events"] for key, row in actual.items()} == expected
    assert len({status for _, _, status in actual}) == 6
