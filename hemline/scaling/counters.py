"""Metrics collected with Spark's Observation API during an existing action, avoiding an extra pass over the data."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation


class ObservedFrame:
    """Expose ``df`` as ``rows`` and compute ``aggregates`` during its first action, which must consume every row.

    The counts are exact if there is no downstream shuffle. Otherwise, rows recomputed after an executor is lost
    are counted again, so use the metrics for reporting only and do not derive results from them.
    """

    def __init__(self, df: DataFrame, *aggregates: Column):
        self._observation = Observation()
        self._by_own_pass = df.agg(*aggregates)
        self.rows = df.observe(self._observation, *aggregates)

    def values(self) -> dict[str, Any]:
        """Return the metrics, blocking until an action on ``rows`` has finished."""
        # Spark drops the metrics when it prunes an empty branch of the plan, so fall back to a separate aggregation.
        was_pruned = not self._observation._jo.getRow().size()
        return (
            self._by_own_pass.first().asDict() if was_pruned else self._observation.get
        )
