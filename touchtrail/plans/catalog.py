"""Registry of plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from touchtrail.plans import (
    ads,
    campaigns,
    channels,
    journeys,
    loads,
    people,
    sessions,
    steps,
    streams,
    upkeep,
)

PLAN_MODULES = (
    loads,
    upkeep,
    streams,
    sessions,
    journeys,
    campaigns,
    channels,
    ads,
    people,
    steps,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
