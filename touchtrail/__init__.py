"""Sessionization, customer journeys and campaign ROI from web, ad and e-commerce feeds, on Apache Spark."""

from touchtrail.settings import Settings

__all__ = ["Settings"]
