"""Registry of batch jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offblock.plans import (
    adhoc,
    airports,
    baselines,
    batch,
    clean,
    conditions,
    crossvalidation,
    evaluation,
    experiments,
    features,
    flights,
    joined,
    predictors,
    quality,
    reports,
    selection,
    statistics,
    training,
    weather,
)
from offblock.streaming import weather as late_weather

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    batch,
    airports,
    flights,
    weather,
    late_weather,
    joined,
    clean,
    features,
    conditions,
    quality,
    reports,
    statistics,
    adhoc,
    training,
    baselines,
    experiments,
    crossvalidation,
    selection,
    predictors,
    evaluation,
)

# A job is a public function whose first parameters are (spark, data_dir).
JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
