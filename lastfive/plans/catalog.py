"""Job discovery."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lastfive.plans import (
    archive,
    games,
    models,
    players,
    quality,
    scoring,
    steps,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in (
            scoring,
            steps,
            archive,
            quality,
            players,
            games,
            models,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
