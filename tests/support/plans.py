"""Helpers for reading operator metrics from an executed Spark plan."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def collect_operator_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute ``df`` and return ``metric`` for each ``operator`` node. AQE must be disabled."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == operator
    ]


def _walk_plan(plan) -> Iterator:
    yield plan
    for i in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(i))
