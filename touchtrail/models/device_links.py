"""Probabilistically link cookies that belong to the same person but are not connected by a login.

All cookies on a private (household) IP address are paired as candidates. On a public IP, candidates are the cookies
in a household-sized block with the same city and day, plus any two cookies that use the IP consecutively. This bounds
the number of pairs per IP observation: a carrier gateway with a million cookies produces a few million candidates
rather than a quadratic number.

Candidates are scored with the Fellegi-Sunter model: each comparison adds the log likelihood ratio of its outcome for
a match versus a non-match. The likelihoods are estimated from pairs in which both cookies have logged in, labelled
by whether they share an account.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchtrail.functions.text import strip_query_and_fragment
from touchtrail.functions.times import calendar_date
from touchtrail.operators.joins import union_by_name
from touchtrail.operators.ordered import scan
from touchtrail.operators.persons import get_distinct_id_pairs
from touchtrail.runtime import materialize

PAIR_KEY = ["cookie_a", "cookie_b"]

# Prior (match, non-match) probabilities of each comparison outcome, updated with pairs labelled from logins.
PRIORS = {
    "address": {
        "home of both": (0.6, 0.2),
        "home of one": (0.3, 0.4),
        "home of neither": (0.1, 0.4),
    },
    "crowding": {"private": (0.9, 0.5), "public": (0.1, 0.5)},
    "city": {"same": (0.85, 0.4), "different": (0.05, 0.5), "unknown": (0.1, 0.1)},
    "pages": {"overlapping": (0.4, 0.3), "disjoint": (0.6, 0.7)},
    "hours": {"overlapping": (0.6, 0.5), "disjoint": (0.4, 0.5)},
}
# Prior strength, as a pseudo-count of labelled pairs per class.
PRIOR_PAIRS = 10
# An IP address with more cookies than this is treated as public rather than as one household.
MAX_COOKIES_PER_PRIVATE_IP = 6
NUM_PAGE_MINHASHES = 8


def link_devices(
    events: DataFrame, conversions: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return likely matches among the pairs not labelled by logins, with their evidence and `probability`."""
    events = events.filter(F.col("anonymous_id").isNotNull())
    pairs = materialize(
        _label_pairs(
            compare_cookies(events), get_distinct_id_pairs(events, conversions).dropna()
        )
    )
    probability = 1 / (1 + F.exp(-_fit_log_odds(pairs)))
    return (
        pairs.filter(F.col("same_person").isNull())
        .select(*PAIR_KEY, "handovers", *PRIORS, probability.alias("probability"))
        .filter(F.col("probability") >= min_probability)
    )


def compare_cookies(events: DataFrame) -> DataFrame:
    """Return all candidate pairs with their comparison outcomes. Duplicate events do not affect the result."""
    events = events.withColumnRenamed("anonymous_id", "cookie")
    ip_usage = materialize(
        events.filter(F.col("ip_address").isNotNull())
        .groupBy("ip_address", "cookie", calendar_date("event_timestamp").alias("day"))
        .agg(F.min("event_timestamp").alias("at"), F.max("geo_city").alias("geo_city"))
    )
    ip_cookie_counts = materialize(
        ip_usage.groupBy("ip_address").agg(F.count_distinct("cookie").alias("crowd"))
    )
    consecutive_pairs = scan(
        ip_usage.drop("geo_city", "day"),
        ["ip_address"],
        ["at", "cookie"],
        previous={"other": "cookie"},
    )
    candidates = (
        union_by_name(
            consecutive_pairs,
            _generate_candidate_pairs(ip_usage, "ip_address"),
            _generate_candidate_pairs(ip_usage, "ip_address", "geo_city", "day"),
        )
        .filter(F.col("other") != F.col("cookie"))
        .join(ip_cookie_counts, "ip_address")
        .groupBy(
            F.least("other", "cookie").alias("cookie_a"),
            F.greatest("other", "cookie").alias("cookie_b"),
        )
        .agg(
            F.count("at").alias("handovers"),
            F.min(F.struct("crowd", "ip_address")).alias("quietest"),
        )
    )
    profiles = materialize(_build_cookie_profiles(events, ip_usage))
    profile_a, profile_b = F.col("a"), F.col("b")
    home_ip_matches = sum(
        (profile["ip_address"] == F.col("quietest.ip_address")).cast("int")
        for profile in (profile_a, profile_b)
    )
    outcomes = {
        "address": F.lit(["home of neither", "home of one", "home of both"])[
            home_ip_matches
        ],
        "crowding": F.when(
            F.col("quietest.crowd") <= MAX_COOKIES_PER_PRIVATE_IP, "private"
        ).otherwise("public"),
        "city": F.when(profile_a["geo_city"] == profile_b["geo_city"], "same")
        .when(profile_a["geo_city"] != profile_b["geo_city"], "different")
        .otherwise("unknown"),
        "pages": F.when(
            F.arrays_overlap(profile_a["pages"], profile_b["pages"]), "overlapping"
        ).otherwise("disjoint"),
        "hours": F.when(
            profile_a["hours"].bitwiseAND(profile_b["hours"]) != 0, "overlapping"
        ).otherwise("disjoint"),
    }
    return (
        candidates.join(profiles.toDF("cookie_a", "a"), "cookie_a")
        .join(profiles.toDF("cookie_b", "b"), "cookie_b")
        .withColumns(outcomes)
        .select(*PAIR_KEY, "handovers", *outcomes)
    )


def _generate_candidate_pairs(ip_usage: DataFrame, *blocking_keys: str) -> DataFrame:
    """Generate all (`cookie`, `other`) pairs within each block, filtering out oversized blocks by count first."""
    members = ip_usage.select(*blocking_keys, "cookie").dropna().distinct()
    small_blocks = materialize(
        members.groupBy(*blocking_keys)
        .count()
        .filter(F.col("count").between(2, MAX_COOKIES_PER_PRIVATE_IP))
    )
    cookies_by_block = (
        members.join(small_blocks, list(blocking_keys), "left_semi")
        .groupBy(*blocking_keys)
        .agg(F.collect_list("cookie").alias("all"))
    )
    pairs = cookies_by_block.withColumn("cookie", F.explode("all")).withColumn(
        "other", F.explode("all")
    )
    return pairs.filter(F.col("cookie") < F.col("other")).select(
        "ip_address", "cookie", "other"
    )


def _build_cookie_profiles(events: DataFrame, ip_usage: DataFrame) -> DataFrame:
    """Build a fixed-size profile per cookie: most frequent IP and city, page MinHash and time-of-day bitmask."""

    def get_most_frequent(column: str) -> DataFrame:
        value_counts = ip_usage.dropna(subset=column).groupBy("cookie", column).count()
        return value_counts.groupBy("cookie").agg(
            F.max(F.struct("count", column))[column].alias(column)
        )

    page = strip_query_and_fragment("page_url")
    minhashes = [
        F.min(F.when(page.isNotNull(), F.xxhash64(F.lit(seed), page)))
        for seed in range(NUM_PAGE_MINHASHES)
    ]
    time_of_day_bit = F.pow(2, F.floor(F.hour("event_timestamp") / 3)).cast("int")
    browsing_features = events.groupBy("cookie").agg(
        F.array(minhashes).alias("pages"), F.bit_or(time_of_day_bit).alias("hours")
    )
    joined = browsing_features.join(get_most_frequent("ip_address"), "cookie").join(
        get_most_frequent("geo_city"), "cookie", "left"
    )
    return joined.select(
        "cookie", F.struct("ip_address", "geo_city", "pages", "hours").alias("profile")
    )


def _label_pairs(pairs: DataFrame, logins: DataFrame) -> DataFrame:
    """Add `same_person`: whether the two cookies share an account, or null if either has no account.

    The join starts from the cookie with fewer accounts, so a kiosk's accounts do not fan out across all its pairs.
    """
    logins = materialize(logins.toDF("cookie", "account"))
    account_counts = materialize(logins.groupBy("cookie").count())
    pairs_with_counts = materialize(
        pairs.join(
            account_counts.toDF("cookie_a", "accounts_a"), "cookie_a", "left"
        ).join(account_counts.toDF("cookie_b", "accounts_b"), "cookie_b", "left")
    )
    a_has_fewer = F.col("accounts_a") <= F.col("accounts_b")
    smaller_side = F.when(a_has_fewer, F.col("cookie_a")).when(
        ~a_has_fewer, F.col("cookie_b")
    )
    larger_side = F.when(a_has_fewer, F.col("cookie_b")).otherwise(F.col("cookie_a"))
    shared_accounts = (
        pairs_with_counts.select(
            *PAIR_KEY, smaller_side.alias("cookie"), larger_side.alias("other")
        )
        .join(logins, "cookie")
        .join(logins.toDF("other", "account"), ["other", "account"])
        .groupBy(PAIR_KEY)
        .agg(F.count("*").alias("shared_accounts"))
    )
    same_person = F.when(a_has_fewer.isNotNull(), F.col("shared_accounts").isNotNull())
    return pairs_with_counts.join(shared_accounts, PAIR_KEY, "left").select(
        *pairs.columns, same_person.alias("same_person")
    )


def _fit_log_odds(pairs: DataFrame) -> Column:
    """Estimate the log odds of a match from labelled pair counts per combination of comparison outcomes."""
    outcome_counts = (
        pairs.dropna(subset="same_person")
        .groupBy("same_person", *PRIORS)
        .count()
        .collect()
    )

    def count_labelled(is_match: bool, **outcomes: str) -> int:
        filters = {"same_person": is_match, **outcomes}
        return sum(
            row["count"]
            for row in outcome_counts
            if all(row[name] == value for name, value in filters.items())
        )

    log_odds = F.lit(math.log((count_labelled(True) + 1) / (count_labelled(False) + 1)))
    for comparison, outcomes in PRIORS.items():
        for outcome, priors in outcomes.items():
            m_probability, u_probability = (
                (
                    count_labelled(is_match, **{comparison: outcome})
                    + PRIOR_PAIRS * prior
                )
                / (count_labelled(is_match) + PRIOR_PAIRS)
                for is_match, prior in zip((True, False), priors)
            )
            log_odds += F.when(
                F.col(comparison) == outcome, math.log(m_probability / u_probability)
            ).otherwise(0)
    return log_odds
