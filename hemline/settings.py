"""Size thresholds that select execution strategies, and a preconfigured SparkSession.

Thresholds never affect results. Each is a Spark config, so it can be tuned per cluster with ``--conf``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

SEED = 42


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast table; larger tables are shuffled.
BROADCAST_BYTES = ConfigLimit("spark.hemline.broadcastBytes", 64 << 20)
# A join key that produces more rows than this is salted across several tasks.
HOT_KEY_ROWS = ConfigLimit("spark.hemline.hotKeyRows", 100_000)
# Target output rows per task in a fan-out step, such as exploding by month or by fold.
TASK_ROWS = ConfigLimit("spark.hemline.taskRows", 1_000_000)
# Maximum number of contexts whose style profiles a task holds as one dense matrix; above this they are joined row by row.
DENSE_CONTEXTS = ConfigLimit("spark.hemline.denseContexts", 4096)
# Number of vectors on each side of a tile in a blocked similarity computation.
TILE_VECTORS = ConfigLimit("spark.hemline.tileVectors", 8192)
# Maximum size of the product vectors broadcast as a search index; larger sets use a shuffle-based search.
INDEX_BYTES = ConfigLimit("spark.hemline.indexBytes", 512 << 20)
# Maximum size of a CSV file whose lines are merged into records by one task; larger files use multiple tasks.
WHOLE_FILE_BYTES = ConfigLimit("spark.hemline.wholeFileBytes", 128 << 20)

_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many small query plans. These options reduce the cost of building, explaining and compiling each one.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving an unset ``master`` to ``spark-submit``. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("hemline").config(
        map={**_SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
