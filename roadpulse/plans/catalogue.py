"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roadpulse.plans import (
    feeds,
    history,
    learning,
    matching,
    network,
    state,
    status,
    stores,
    streams,
    vehicles,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        feeds,
        matching,
        status,
        state,
        history,
        stores,
        vehicles,
        network,
        streams,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
