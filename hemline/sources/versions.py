"""Versioned storage for models and other multi-file artifacts that must be published atomically."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from hemline.errors import MissingSourceError, InvalidInputError
from hemline.sources import files


def save_version(
    spark: SparkSession,
    folder: str,
    kind: str,
    write_fn: Callable[[str], None],
    **metadata: Any,
) -> str:
    """Call ``write_fn`` with a new version path under ``folder`` and return that path.

    The version is published atomically by writing a manifest containing ``metadata``. Until then, readers see the
    previous version, which is not deleted.
    """
    version = f"{kind}-{uuid.uuid4().hex}"
    path = files.join(folder, version)
    write_fn(path)
    manifest = {"version": version, "bytes": files.size(spark, path), **metadata}
    files.write_json(spark, files.join(folder, f"{kind}.json"), manifest)
    return path


def load_version(
    spark: SparkSession, folder: str, kind: str
) -> tuple[str, dict[str, Any]]:
    """Return the path and metadata of the latest version in ``folder``, raising if files are missing or truncated."""
    if not files.exists(spark, files.join(folder, f"{kind}.json")):
        raise MissingSourceError(f"no complete {kind} is stored at {folder}")
    metadata = files.read_json(spark, files.join(folder, f"{kind}.json"))
    path = files.join(folder, metadata.pop("version"))
    if not files.exists(spark, path) or files.size(spark, path) != metadata.pop(
        "bytes"
    ):
        raise InvalidInputError(f"the {kind} at {path} is incomplete")
    return path, metadata
