"""String expressions for campaign tags and page URLs."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchtrail.functions.times import column

_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Whitespace counts as non-empty."""
    return column(text).isNotNull() & (column(text) != "")


def empty_as_null(text: Column | str) -> Column:
    return F.nullif(column(text), F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other letters unchanged."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def strip_query_and_fragment(url: Column | str) -> Column:
    """Remove the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "#", 1), "?", 1)


def query_parameter(url: Column | str, name: str) -> Column:
    """Extract the first value of a query parameter without decoding it, or an empty string if absent."""
    return F.regexp_extract(
        url, rf"\A[^?#]*+\?(?:[^#]*?&)??{re.escape(name)}=([^&#]*)", 1
    )


def decode_url_or_original(text: Column | str) -> Column:
    """Decode form-encoded text as UTF-8, returning it unchanged if any part is invalid."""
    text = column(text)
    has_invalid_escape = text.rlike("%(?![0-9A-Fa-f]{2})")
    # Spark decodes invalid UTF-8 to the replacement character, so mask legitimate occurrences first.
    masked = F.regexp_replace(text, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    has_invalid_utf8 = F.try_url_decode(masked).contains(_REPLACEMENT_CHARACTER)
    return (
        F.when(~text.contains("%"), F.replace(text, F.lit("+"), F.lit(" ")))
        .when(has_invalid_escape | has_invalid_utf8, text)
        .otherwise(F.try_url_decode(text))
    )
