"""Intermediate results, kept where they outlive any executor: under ``spark.checkpoint.dir``."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from hemline.errors import UnsafeLocationError

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_checkpointed_dfs: WeakSet[DataFrame] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise UnsafeLocationError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hemline-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_paths(spark: SparkSession, *names: str) -> list[str]:
    """Return a path for each name, all under one unique subdirectory of the checkpoint directory."""
    scratch_dir = posixpath.join(
        get_checkpoint_dir(spark), f"hemline-{uuid.uuid4().hex}"
    )
    return [posixpath.join(scratch_dir, name) for name in names]


def checkpoint(df: DataFrame, eager: bool = True) -> DataFrame:
    """Checkpoint ``df`` to reliable storage and truncate its lineage: immediately if ``eager``, otherwise on first use.

    A DataFrame returned by an earlier eager call is not checkpointed again.
    """
    if df in _checkpointed_dfs:
        return df
    get_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager)
    if eager:
        _checkpointed_dfs.add(df)
    return df
