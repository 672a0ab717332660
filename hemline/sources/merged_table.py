"""A merge-on-read table that supports upserts without a full rewrite."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hemline.errors import MissingSourceError
from hemline.sources import files


class MergedTable:
    """A table stored as Parquet parts, with a commit log whose latest entry lists the active parts.

    ``combine`` reduces rows with the same key to one row and must be commutative and associative. A merge
    writes only the combined changes as a new part, and reads combine all active parts. Once there are
    ``max_parts`` parts, the next merge compacts the newest ones to keep reads cheap. An older part is rewritten
    only when the newer parts total at least half its size.

    A merge is committed when its log entry is written, atomically with the caller's ``progress`` metadata.
    A failure before that leaves the last committed state intact. Superseded parts are not deleted. Concurrent
    writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine: Callable[[DataFrame], DataFrame],
        max_parts: int = 16,
    ):
        self._spark = spark
        self._folder = folder
        self._log = files.join(folder, "_log")
        self._combine = combine
        self._max_parts = max_parts

    def exists(self) -> bool:
        return self._state()["version"] > 0

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata recorded by committed merges."""
        return self._state()["progress"]

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per key."""
        parts = self._state()["parts"]
        return (
            self._scan(parts) if len(parts) == 1 else self._combine(self._scan(parts))
        )

    def read_uncombined(self) -> DataFrame:
        """Return all row versions in the active parts. Avoids a shuffle and is suitable for immutable columns."""
        return self._scan(self._state()["parts"])

    def merge(self, changes_df: DataFrame, **progress: Any) -> None:
        """Upsert ``changes_df`` into the table."""
        state = self._state()
        version, parts = state["version"] + 1, state["parts"]
        if len(parts) >= self._max_parts:
            sizes = [
                files.size(self._spark, files.join(self._folder, part))
                for part in parts
            ]
            compact_from = next(
                (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])),
                len(parts) - 1,
            )
            changes_df, parts = (
                self._scan(parts[compact_from:]).unionByName(changes_df),
                parts[:compact_from],
            )
        new_part = f"{version:010d}-{uuid.uuid4().hex}"
        self._combine(changes_df).write.parquet(files.join(self._folder, new_part))
        entry = {
            "version": version,
            "parts": [*parts, new_part],
            "progress": {**state["progress"], **progress},
        }
        files.write_json(
            self._spark,
            files.join(self._log, f"{version:010d}.json"),
            entry,
            replace=False,
        )

    def _state(self) -> dict[str, Any]:
        entries = files.list_names(self._spark, self._log, "[0-9]*.json")
        if not entries:
            return {"version": 0, "parts": [], "progress": {}}
        return files.read_json(self._spark, files.join(self._log, entries[-1]))

    def _scan(self, parts: list[str]) -> DataFrame:
        if not parts:
            raise MissingSourceError(f"no table is stored at {self._folder}")
        return self._spark.read.parquet(
            *(files.join(self._folder, part) for part in parts)
        )
