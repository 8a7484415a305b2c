"""Model media and pages as states of an absorbing Markov chain that ends in conversion or non-conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtrail.functions.metrics import coalesce_zero, safe_divide, total
from touchtrail.operators.joins import union_by_name
from touchtrail.operators.paths import CONVERSION_STATE, MEDIUM_PREFIX, START_STATE
from touchtrail.operators.walks import solve_expected_rewards
from touchtrail.runtime import materialize


def compute_removal_effects(transitions: DataFrame, revenue: DataFrame) -> DataFrame:
    """Credit each medium by its removal effect: the share of conversions lost if reaching it ended the path.

    A single solve covers all media. The lost conversions are the paths that reach the medium and then convert.
    The probability of reaching it is its expected visit count from the start divided by that from the medium itself.

    Args:
        transitions: The result of `count_transitions`.
        revenue: A single-row, single-column DataFrame with the revenue to attribute.
    """
    chain = materialize(transitions).withColumnsRenamed(
        {"from_state": "state", "to_state": "next_state"}
    )
    medium_transitions = chain.filter(F.col("next_state").startswith(MEDIUM_PREFIX))
    media = medium_transitions.select(F.col("next_state").alias("state")).distinct()
    rewards = union_by_name(
        media.select("state", F.col("state").alias("kind"), F.lit(1.0).alias("value")),
        chain.filter(F.col("next_state") == CONVERSION_STATE).select(
            "state",
            F.lit(CONVERSION_STATE).alias("kind"),
            F.col("probability").alias("value"),
        ),
    )
    expected_rewards = solve_expected_rewards(medium_transitions, rewards)
    state = F.col("state")
    kind = F.col("kind")
    value = F.col("value")
    base_probability = (
        expected_rewards.filter((state == START_STATE) & (kind == CONVERSION_STATE))
        .agg(total(value))
        .scalar()
    )
    hitting_probability = total(F.when(state == START_STATE, value)) / F.sum(
        F.when(state == kind, value)
    )
    effects = (
        expected_rewards.withColumn(
            "medium_state", F.when(kind == CONVERSION_STATE, state).otherwise(kind)
        )
        .filter(F.col("medium_state") != START_STATE)
        .groupBy("medium_state")
        .agg(
            (
                hitting_probability * total(F.when(kind == CONVERSION_STATE, value))
            ).alias("lost")
        )
        .withColumn("base_probability", base_probability)
        .select(
            "medium_state",
            "base_probability",
            F.greatest(F.col("base_probability") - F.col("lost"), F.lit(0.0)).alias(
                "probability_without"
            ),
            F.least(
                coalesce_zero(safe_divide("lost", "base_probability")), F.lit(1.0)
            ).alias("removal_effect"),
        )
    )
    credit_share = coalesce_zero(
        safe_divide("removal_effect", effects.agg(F.sum("removal_effect")).scalar())
    )
    return effects.withColumn("credit_share", credit_share).withColumn(
        "credited_revenue", F.col("credit_share") * revenue.scalar().cast("double")
    )


def compute_page_values(page_transitions: DataFrame) -> DataFrame:
    """Compute the probability that a session continuing from each page ends in a conversion.

    Args:
        page_transitions: The result of `count_page_transitions`.
    """
    page_transitions = materialize(page_transitions)
    transition_count = F.col("moves")
    # Page reloads are self-loops. Excluding them gives the same probabilities in fewer iterations.
    leaves_page = ~F.col("next_page").eqNullSafe(F.col("page"))
    page_counts = materialize(
        page_transitions.groupBy("page").agg(
            F.sum(transition_count).alias("page_views"),
            total(F.when(F.col("converted"), transition_count)).alias("success_exits"),
            total(F.when(~F.col("converted"), transition_count)).alias("failure_exits"),
            F.sum(F.when(leaves_page, transition_count)).alias("departures"),
        )
    )
    state = F.col("page").alias("state")
    transition_probabilities = (
        page_transitions.filter(F.col("next_page") != F.col("page"))
        .join(page_counts, "page")
        .select(
            state,
            F.col("next_page").alias("next_state"),
            safe_divide(transition_count, "departures").alias("probability"),
        )
    )
    rewards = page_counts.select(
        state,
        F.lit(CONVERSION_STATE).alias("kind"),
        safe_divide("success_exits", "departures").alias("value"),
    )
    expected_rewards = solve_expected_rewards(
        transition_probabilities, rewards
    ).withColumnRenamed("state", "page")
    conversion_probability = F.least(F.greatest("value", F.lit(0.0)), F.lit(1.0)).alias(
        "conversion_probability"
    )
    return page_counts.join(expected_rewards, "page", "left").select(
        "page", "page_views", "success_exits", "failure_exits", conversion_probability
    )
