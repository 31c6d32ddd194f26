"""Registry of all built-in jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tierhouse.queries.audits import jobs as audits
from tierhouse.queries.bronze import jobs as bronze
from tierhouse.queries.changes import jobs as changes
from tierhouse.queries.estimates import jobs as estimates
from tierhouse.queries.files import jobs as files
from tierhouse.queries.repairs import jobs as repairs
from tierhouse.queries.reports import jobs as reports
from tierhouse.queries.runs import jobs as runs
from tierhouse.queries.silver import jobs as silver
from tierhouse.queries.staging import jobs as staging
from tierhouse.queries.streams import jobs as streams

_LAYERS = (files, staging, bronze, changes, silver)
_CROSS_LAYER_AREAS = (audits, repairs, estimates, reports, streams, runs)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (*_LAYERS, *_CROSS_LAYER_AREAS)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
