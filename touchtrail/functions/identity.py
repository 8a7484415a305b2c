"""Key expressions for visitors and sessions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def visitor_id() -> Column:
    """Return `user_id`, falling back to `anonymous_id`, or null if both are null."""
    return F.coalesce("user_id", "anonymous_id")


def session_id() -> Column:
    """Return the MD5 hash of the visitor ID and session number, or null if the visitor ID is null.

    Sessions are numbered from the oldest retained event, so a session's ID changes when earlier
    sessions arrive late or expire. `(visitor_id, session_start)` is a more stable key.
    """
    return F.md5(
        F.concat("visitor_id", F.lit("-"), F.col("session_number").cast("string"))
    )


def event_order() -> Column:
    """Return a deterministic sort key for a visitor's events: timestamp, with event ID as the tiebreaker."""
    return F.struct("event_timestamp", "event_id")
