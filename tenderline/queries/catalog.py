"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tenderline.queries import (
    cards,
    deadlines,
    evidence,
    forecast,
    history,
    predictions,
    reports,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        forecast,
        cards,
        evidence,
        deadlines,
        history,
        reports,
        streams,
        predictions,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
