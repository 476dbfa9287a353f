"""The ready-made jobs by name, and their parameters as text."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from quayside.plans import (
    changes,
    directory,
    elt,
    files,
    operations,
    rules,
    sales,
    streams,
    tables,
)

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (
        files,
        directory,
        tables,
        rules,
        changes,
        sales,
        operations,
        streams,
        elt,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_defaults(job: Job) -> dict[str, Any]:
    """A job's parameters beyond the session and the data folder, with their default values."""
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def parse_job_arguments(job: Job, assignments: Iterable[str]) -> dict[str, Any]:
    """Arguments from ``name=value`` texts. A value takes the type of its default; commas separate a list."""
    defaults, arguments = get_job_defaults(job), {}
    for assignment in assignments:
        name, equals, text = assignment.partition("=")
        if name not in defaults or not equals:
            raise ValueError(
                f"{assignment!r} sets none of its parameters ({', '.join(defaults) or 'it has none'})"
            )
        try:
            arguments[name] = _parse_value(text, defaults[name])
        except (ValueError, ArithmeticError):
            raise ValueError(
                f"{text!r} is no value for {name}, whose default is {defaults[name]}"
            ) from None
    return arguments


def parameter_text(value: Any) -> str:
    """A parameter's value as :func:`job_arguments` reads it."""
    if isinstance(value, tuple):
        return ",".join(map(parameter_text, value))
    if isinstance(value, date):
        return value.isoformat()
    return "" if value is None else str(value)


def _parse_value(text: str, like: Any) -> Any:
    if isinstance(like, tuple):
        return tuple(_parse_value(item, like[0]) for item in text.split(","))
    if isinstance(like, date):
        return type(like).fromisoformat(text)
    return (text or None) if like is None else type(like)(text)
