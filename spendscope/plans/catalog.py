"""Registry of the reports and jobs that run on a source directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from spendscope.plans import (
    churn_scores,
    churn_training,
    churn_warnings,
    close,
    dashboard,
    forecasts,
    lifecycle,
    maintenance,
    management,
    marketing,
    quality,
    refresh,
    review,
    segmentation,
    spending,
    tables,
)

Plan = Callable[..., DataFrame]

MODULES = [
    refresh,
    close,
    tables,
    management,
    review,
    dashboard,
    segmentation,
    marketing,
    spending,
    lifecycle,
    quality,
    maintenance,
    churn_training,
    churn_scores,
    churn_warnings,
    forecasts,
]


def discover_plans(module: ModuleType) -> dict[str, Plan]:
    """Return public functions defined in ``module`` that require exactly ``(spark, source_dir)``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and _required_parameters(member) == ["spark", "source_dir"]
    }


def all_plans() -> dict[str, Plan]:
    return {
        name: plan
        for module in MODULES
        for name, plan in discover_plans(module).items()
    }


def _required_parameters(function: Plan) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
