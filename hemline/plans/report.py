"""Job results and metrics reporting."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger("hemline.report")


class Report(dict):
    """Job metrics keyed by name. Each metric is logged when it is added."""

    def add(self, name: str, value: Any) -> Any:
        self[name] = value
        log.info("%s: %s", name, value)
        return value

    def add_row(self, name: str, single_row_df: DataFrame) -> dict:
        return self.add(name, single_row_df.collect()[0].asDict())

    def add_rows(self, name: str, small_df: DataFrame, *sort_by: str) -> list[dict]:
        """Collect and add a small, bounded result, such as a top-ten list."""
        rows = sorted(
            small_df.collect(), key=lambda row: [row[column] for column in sort_by]
        )
        return self.add(name, [row.asDict() for row in rows])

    def warn(self, message: str) -> None:
        self.setdefault("warnings", []).append(message)
        log.warning(message)


@dataclass(frozen=True)
class JobResult:
    rows: DataFrame
    report: Report = field(default_factory=Report)
