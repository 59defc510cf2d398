"""Stage intermediate results in the shared directory set by ``spark.checkpoint.dir``.

A staged result survives executor loss, truncates the lineage, supports column pruning and provides
an exact row count for later broadcast decisions.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from centflow.errors import SettingsError
from centflow.session import is_single_machine
from centflow.sources.files import FreshFolder, WriteResult

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Directories to clean up for each active scope, ordered from outermost to innermost.
_scopes: ContextVar[tuple[list[FreshFolder], ...]] = ContextVar("scopes", default=())


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only on a single machine."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise SettingsError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="centflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> FreshFolder:
    """Return a unique scratch location under the checkpoint directory."""
    return FreshFolder(spark, get_checkpoint_folder(spark), f"centflow-{purpose}-")


def stage(rows: DataFrame, **metrics: Column) -> WriteResult:
    """Materialize ``rows`` to scratch storage, collecting the row count and the given metrics."""
    return _new_scoped_folder(rows.sparkSession, _scopes.get()).write(rows, metrics)


def stage_result(rows: DataFrame) -> WriteResult:
    """Stage a result that outlives the current scope and is cleaned up with the enclosing scope."""
    return _new_scoped_folder(rows.sparkSession, _scopes.get()[:-1]).write(rows, {})


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data staged in this scope on exit. Can also decorate jobs that end in a write.

    Data staged outside any scope is retained because a lazy DataFrame may still need to read it.
    """
    staged_folders: list[FreshFolder] = []
    token = _scopes.set((*_scopes.get(), staged_folders))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in staged_folders:
            folder.remove()


def _new_scoped_folder(
    spark: SparkSession, scopes: tuple[list[FreshFolder], ...]
) -> FreshFolder:
    folder = new_scratch_folder(spark, "stage")
    if scopes:
        scopes[-1].append(folder)
    return folder
