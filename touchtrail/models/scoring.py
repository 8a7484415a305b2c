"""Probability models that are trained on an earlier period, saved, and used to score a later one."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchtrail.functions.times import MINUTE, WEEK, time_bucket
from touchtrail.operators.outlines import with_later_conversions
from touchtrail.operators.sessions import Measure, sessionize_events, drop_null_visitors
from touchtrail.operators.site import ADD_TO_CART, FORM_SUBMIT
from touchtrail.runtime import materialize
from touchtrail.settings import Settings

# Event types that signal purchase intent.
INTENT_EVENTS = (ADD_TO_CART, FORM_SUBMIT)

# Lookback for the visit count, a measure of engagement; an all-time count would drift with the data window.
RECENT_VISITS_WINDOW = 2 * WEEK

# Precision of the Gaussian prior on the weights. It regularizes small samples and has little effect on large ones.
PRIOR_PRECISION = 10


@dataclass(frozen=True)
class HashedLogisticScorer:
    """An L2-regularized logistic regression over hashed features.

    Feature hashing needs no vocabulary, so inputs can have any cardinality, and null or unseen values
    contribute nothing to the score.
    """

    label: str
    inputs: tuple[str, ...]
    hash_bits: int

    def train_and_score(
        self, train_df: DataFrame, scoring_df: DataFrame, model_path: str
    ) -> DataFrame:
        """Fit on all of `train_df`, save the model to a new `model_path`, and score `scoring_df` with it.

        Identical examples are collapsed into one weighted row. Features are coarse, so the optimizer
        iterates over far fewer rows than there are examples. Without training data, every row scores 0.5.
        """
        example_counts = train_df.groupBy(
            *self.inputs, F.col(self.label).cast("double").alias("label")
        ).count()
        weighted_df = materialize(
            self._hashed(example_counts).select("features", "label", "count")
        )
        num_examples = weighted_df.agg(F.sum("count")).first()[0]
        if not num_examples:
            return scoring_df.withColumn("score", F.lit(0.5))
        regression = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=PRIOR_PRECISION / num_examples,
            standardization=False,
            tol=1e-4,
        )
        regression.fit(weighted_df).save(model_path)
        return self.score(scoring_df, model_path)

    def score(self, df: DataFrame, model_path: str) -> DataFrame:
        """Add a `score` column using the model saved at `model_path`."""
        predictions = LogisticRegressionModel.load(model_path).transform(
            self._hashed(df)
        )
        return predictions.select(
            *df.columns, vector_to_array(F.col("probability"))[1].alias("score")
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        hasher = FeatureHasher(
            inputCols=list(self.inputs),
            outputCol="features",
            numFeatures=1 << self.hash_bits,
        )
        return hasher.transform(df)


PROPENSITY_SCORER = HashedLogisticScorer(
    label="converted",
    inputs=(
        "depth",
        "length",
        "logged_in",
        "visits",
        "first_touch_medium",
        "device_type",
        *INTENT_EVENTS,
    ),
    hash_bits=14,
)

CLICK_SCORER = HashedLogisticScorer(
    label="was_clicked",
    inputs=(
        "campaign_id",
        "ad_platform",
        "ad_format",
        "site",
        "slot",
        "device_type",
        "day_part",
        "cookieless",
    ),
    hash_bits=15,
)


def build_session_examples(
    events: DataFrame, conversions: DataFrame, horizon: timedelta, settings: Settings
) -> DataFrame:
    """Build session features for `PROPENSITY_SCORER`, labelled by whether a conversion followed within `horizon`.

    Features come from the session's own events and the visitor's earlier ones, never from conversions.
    """
    intent_measures = {
        event_type: Measure(F.max, F.col("event_type").eqNullSafe(event_type))
        for event_type in INTENT_EVENTS
    }
    sessions = materialize(
        drop_null_visitors(
            sessionize_events(
                events, settings, ["first_touch_medium", "device_type"], intent_measures
            )
        )
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy(
        time_bucket("session_start", MINUTE)
    )
    features_df = sessions.withColumns(
        {
            "depth": _log_bucket(F.col("event_count")),
            "length": _log_bucket(1 + F.col("session_duration_seconds") / 60),
            "visits": _log_bucket(
                F.count("*").over(
                    visitor_window.rangeBetween(-RECENT_VISITS_WINDOW // MINUTE, 0)
                )
            ),
        }
    )
    outcomes_df = with_later_conversions(
        features_df, conversions, min(horizon, settings.lookback)
    )
    return outcomes_df.select(
        *features_df.columns, (F.col("conversions") > 0).alias("converted")
    )


def build_impression_examples(impressions: DataFrame) -> DataFrame:
    """Build `CLICK_SCORER` features for impressions with a known click outcome.

    Cost, click time and load time are excluded because they leak the label.
    """
    derived_features = {
        "site": F.substring_index("placement", "/", 1),
        "slot": F.substring_index("placement", "/", -1),
        "day_part": F.floor(F.hour("impression_timestamp") / 4).cast("string"),
        "cookieless": F.col("anonymous_id").isNull(),
    }
    labelled_df = impressions.filter(F.col("was_clicked").isNotNull()).withColumns(
        derived_features
    )
    return labelled_df.select(
        "impression_id",
        "impression_timestamp",
        CLICK_SCORER.label,
        *CLICK_SCORER.inputs,
    )


def _log_bucket(value: Column) -> Column:
    """Return the natural logarithm, rounded down to a multiple of 0.1."""
    return F.floor(10 * F.log(value)) / 10
