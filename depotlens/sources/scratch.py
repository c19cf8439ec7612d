"""Folders for intermediate tables, inside the shared folder that ``spark.checkpoint.dir`` names.

Every executor can read that folder, so what is written there outlives the loss of any of them.
"""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from depotlens.sources import files

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScratchScope:
    """The paths allocated within a ``scratch_scope`` block."""

    intermediate: list[str] = field(default_factory=list)
    kept: list[str] = field(default_factory=list)


_current_scope: ContextVar[ScratchScope | None] = ContextVar("scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="depotlens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, registering it for cleanup if a scope is active."""
    path = _generate_unique_path(spark, purpose)
    if scope := _current_scope.get():
        scope.intermediate.append(path)
    return path


def new_persistent_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique default output path. Unlike ``new_scratch_path``, it is excluded from scope cleanup."""
    path = _generate_unique_path(spark, purpose)
    logger.info("writing the %s to %s", purpose, path)
    if scope := _current_scope.get():
        scope.kept.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """Track the paths allocated by ``new_scratch_path`` within the block and delete only those on exit.

    DataFrames built in the block may depend on those paths, so write or collect them before it exits.
    Paths allocated outside a scope are not cleaned up, like Spark's own checkpoints.
    """
    scope = ScratchScope()
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for path in scope.intermediate:
            file_system, hadoop_path = files.resolve(spark, path)
            file_system.delete(hadoop_path, True)


def _generate_unique_path(spark: SparkSession, purpose: str) -> str:
    return files.child_path(
        shared_folder(spark), f"depotlens-{purpose}-{uuid.uuid4().hex}"
    )
