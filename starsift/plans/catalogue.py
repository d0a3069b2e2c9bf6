"""Catalogue of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.plans import (
    evaluation,
    features,
    ingestion,
    quality,
    sentiment,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in pipeline order."""
    return {
        name: member
        for module in (
            ingestion,
            quality,
            sentiment,
            features,
            training,
            evaluation,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
