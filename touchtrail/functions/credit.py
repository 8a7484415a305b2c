"""Five rule-based attribution models that split a conversion across the touchpoints of its journey.

Each model assigns a weight (its `share` column) to each touchpoint. Attributed value is that weight
times the conversion value, and attributed conversions are the sum of the weights.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from touchtrail.settings import Settings


@dataclass(frozen=True)
class AttributionModel:
    """An attribution model's name and its column names in journeys and reports."""

    name: str
    stem: str
    single_touch: bool = False

    @property
    def share(self) -> str:
        return f"{self.stem}_share"

    @property
    def value(self) -> str:
        return f"{self.stem}_value"

    @property
    def revenue(self) -> str:
        return f"{self.stem}_revenue"


FIRST_TOUCH = AttributionModel("first_touch", "first_touch", single_touch=True)
LAST_TOUCH = AttributionModel("last_touch", "last_touch", single_touch=True)
LINEAR = AttributionModel("linear", "linear_attribution")
TIME_DECAY = AttributionModel("time_decay", "time_decay")
POSITION_BASED = AttributionModel("position_based", "position_based")
MODELS = (FIRST_TOUCH, LAST_TOUCH, LINEAR, TIME_DECAY, POSITION_BASED)

# Roles of the first, middle and last touchpoints of a journey, in that order.
ROLES = ("acquisition", "nurture", "conversion")


def is_first_touch() -> Column:
    return F.col("touchpoint_position") == 1


def is_last_touch() -> Column:
    return F.col("touchpoint_position") == F.col("total_touchpoints")


def attribution_weights(
    journey_window: WindowSpec, settings: Settings
) -> dict[str, Column]:
    """Return each model's touchpoint weight, keyed by column name. `journey_window` must span a whole journey.

    Weights sum to 1 per journey, with one exception: a two-touch journey has no middle touchpoints,
    and the position-based model does not redistribute the middle weight.
    """
    num_touchpoints = F.col("total_touchpoints")
    decay_weight = F.exp(F.col("days_before_conversion") * -settings.decay_rate)
    first_weight, middle_weight, last_weight = settings.position_weights
    position_weight = (
        F.when(is_first_touch() & is_last_touch(), 1.0)
        .when(is_first_touch(), first_weight)
        .when(is_last_touch(), last_weight)
        .otherwise(middle_weight / (num_touchpoints - 2))
    )
    return {
        FIRST_TOUCH.share: is_first_touch().cast("double"),
        LAST_TOUCH.share: is_last_touch().cast("double"),
        LINEAR.share: 1.0 / num_touchpoints,
        TIME_DECAY.share: decay_weight / F.sum(decay_weight).over(journey_window),
        POSITION_BASED.share: position_weight,
    }


def attributed_value(model: AttributionModel) -> Column:
    """Return the conversion value that the model attributes to a touchpoint.

    A null conversion value gives null, except that a zero weight in a single-touch model always gives 0.
    """
    weight = F.col(model.share)
    weighted_value = F.col("conversion_value").cast("double") * weight
    return (
        F.when(weight == 0, 0.0).otherwise(weighted_value)
        if model.single_touch
        else weighted_value
    )


def touchpoint_role() -> Column:
    """Return the touchpoint's role. A journey's only touchpoint counts as acquisition."""
    acquisition, nurture, conversion = ROLES
    return (
        F.when(is_first_touch(), acquisition)
        .when(is_last_touch(), conversion)
        .otherwise(nurture)
    )
