"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans import (
    diagnostics,
    modelling,
    performance,
    preparation,
    streams,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a plan.
PLANS: dict[str, Plan] = {
    name: function
    for module in (preparation, modelling, upkeep, diagnostics, performance, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def describe_plans() -> str:
    """List each plan's name with the first line of its docstring."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(plan).splitlines()[0]}"
        for name, plan in PLANS.items()
    )
