"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recallyard.plans import (
    audits,
    campaigns,
    dealers,
    enrolments,
    operations,
    predictions,
    repairs,
    reporting,
    streams,
    vehicles,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    vehicles,
    dealers,
    enrolments,
    repairs,
    reporting,
    campaigns,
    operations,
    audits,
    streams,
    predictions,
)


def all_plans() -> dict[str, Plan]:
    """Return the public functions in `PLAN_MODULES` that take `(spark, data_dir, ...)`, by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
