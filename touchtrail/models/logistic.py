"""L2-regularised logistic regression on sparse binary features, with weights precise enough for reporting."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchtrail.functions.metrics import coalesce_zero
from touchtrail.operators.joins import union_by_name
from touchtrail.operators.walks import solve_fixed_point
from touchtrail.runtime import materialize, create_df_from_columns, write_and_reread
from touchtrail.schemas import LONG, DOUBLE, make_schema

INTERCEPT_INDEX = 0

_CORRECTION_TOLERANCE = 1e-6


def fit_logistic(examples: DataFrame, penalty: float) -> DataFrame:
    """Fit the model and return the `weight` of each `input`, with the unpenalised intercept at `INTERCEPT_INDEX`.

    MLlib stops once the loss converges to machine precision, which leaves the weights uncertain in the seventh digit.
    One step of Newton's method then doubles the number of correct digits.

    Args:
        examples: Rows with a unique `example` ID, sorted 1-based feature indices (`inputs`), `trials` and `successes`.
            The data must contain both successes and failures.
        penalty: Regularisation strength. The objective is mean log loss + penalty * sum of squared weights.
    """
    examples = materialize(examples)
    total_trials, num_features = examples.agg(
        F.sum("trials"), F.max(F.array_max("inputs"))
    ).first()
    weights = _fit_initial_weights(examples, num_features, penalty)
    corrections = _newton_step(
        examples, weights, ridge=2 * penalty * total_trials
    ).withColumnRenamed("state", "input")
    corrected_weight = (F.col("weight") + coalesce_zero("value")).alias("weight")
    return weights.join(corrections, "input", "left").select("input", corrected_weight)


def _fit_initial_weights(
    examples: DataFrame, num_features: int, penalty: float
) -> DataFrame:
    vocabulary = [str(index) for index in range(1, num_features + 1)]
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "inputs", "features"
    ).transform(examples.withColumn("inputs", F.col("inputs").cast("array<string>")))
    outcomes = F.posexplode(
        F.array(F.col("trials") - F.col("successes"), "successes")
    ).alias("label", "weight")
    training_data = vectors.select("features", outcomes).filter(F.col("weight") > 0)
    # Double the penalty because Spark's L2 term is half the sum of squared weights.
    regression = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=1e-15, maxIter=1_000
    )
    model = regression.setWeightCol("weight").fit(training_data)
    weights = [model.intercept, *model.coefficients.toArray()]
    return create_df_from_columns(
        examples.sparkSession,
        make_schema(input=LONG, weight=DOUBLE),
        range(num_features + 1),
        weights,
    )


def _newton_step(examples: DataFrame, weights: DataFrame, ridge: float) -> DataFrame:
    """Solve Hessian * step = -gradient as a fixed-point problem by dividing each equation by its Hessian row sum."""
    probability = F.col("chance")
    loss_derivatives = (
        examples.withColumn("inputs", F.array_prepend("inputs", INTERCEPT_INDEX))
        .withColumn("input", F.explode("inputs"))
        .join(weights, "input")
        .groupBy(examples.columns)
        .agg((1 / (1 + F.exp(-F.sum("weight")))).alias("chance"))
        .select(
            F.explode("inputs").alias("state"),
            "inputs",
            (F.col("successes") - F.col("trials") * probability).alias("slope"),
            (F.col("trials") * probability * (1 - probability)).alias("curvature"),
        )
    )
    penalty_derivatives = weights.filter(F.col("input") != INTERCEPT_INDEX).select(
        F.col("input").alias("state"),
        F.array("input").alias("inputs"),
        (-ridge * F.col("weight")).alias("slope"),
        F.lit(ridge).alias("curvature"),
    )
    derivatives = materialize(union_by_name(loss_derivatives, penalty_derivatives))
    row_sums = derivatives.groupBy("state").agg(
        F.sum("slope").alias("slope"),
        F.sum(F.col("curvature") * F.size("inputs")).alias("scale"),
    )
    coefficient = (F.col("state") == F.col("next_state")).cast("double") - F.col(
        "curvature"
    ) / F.col("scale")
    iteration_matrix = (
        derivatives.withColumn("next_state", F.explode("inputs"))
        .groupBy("state", "next_state")
        .agg(F.sum("curvature").alias("curvature"))
        .join(row_sums, "state")
        .select("state", "next_state", coefficient.alias("factor"))
    )
    constants = row_sums.select(
        "state",
        F.lit("step").alias("kind"),
        (F.col("slope") / F.col("scale")).alias("value"),
    )
    return solve_fixed_point(
        write_and_reread(iteration_matrix), constants, _CORRECTION_TOLERANCE
    )
