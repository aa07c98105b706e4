"""Finding queries by name, and giving them their parameters as text."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from datetime import date
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from ledgerspark.functions.dates import Period
from ledgerspark.queries import (
    continuity,
    dimensions,
    loading,
    loans,
    marts,
    models,
    postings,
    streams,
    trial_balance,
)

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    loading,
    marts,
    trial_balance,
    postings,
    continuity,
    dimensions,
    loans,
    streams,
    models,
)
# Other types read their own text.
PARAMETER_PARSERS = {date: date.fromisoformat, Period: Period.parse}

QUERIES: dict[str, Query] = {
    name: function
    for topic in QUERY_MODULES
    for name, function in vars(topic).items()
    if inspect.isfunction(function)
    and function.__module__ == topic.__name__
    and not name.startswith("_")
}


def parameters(query: Query) -> dict[str, object]:
    """The parameters that a query takes besides the session and its folder, with their defaults."""
    declared = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in declared
        if parameter.default is not parameter.empty
    }


def parse_parameters(query: Query, assignments: Iterable[str]) -> dict[str, object]:
    """Turn texts such as "period=2018-04-01..2018-06-30" into a query's keyword arguments."""
    known = parameters(query)
    types = get_type_hints(query)
    arguments = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in known:
            raise ValueError(
                f"{query.__name__} has no parameter {name}; it takes: {', '.join(known) or 'none'}"
            )
        wanted = next(iter(get_args(types[name])), types[name])
        arguments[name] = PARAMETER_PARSERS.get(wanted, wanted)(text)
    return arguments
