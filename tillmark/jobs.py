"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillmark.plans import (
    classification,
    cleaning,
    corpus,
    end_to_end,
    estimates,
    evaluation,
    graph,
    ingestion,
    labels,
    matching,
    sampling,
    streams,
)

Job = Callable[..., DataFrame]


def _collect_public_functions(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and inspect.getmodule(value) is module
        and name[0] != "_"
    }


JOBS = _collect_public_functions(
    end_to_end,
    ingestion,
    cleaning,
    labels,
    sampling,
    corpus,
    classification,
    evaluation,
    matching,
    estimates,
    graph,
    streams,
)
