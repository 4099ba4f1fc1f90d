"""Shared storage for job checkpoints and intermediate tables."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farelane.sources.folders import WorkFolder
from farelane.sources.parquet import store

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame to a table and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder for the life of the process. On a
    cluster the executors could not see such a folder, so the setting is required there.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="farelane-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write a Parquet table, for loops that join their own results.

    A checkpoint inherits the optimizer's size estimate, which every join multiplies until the
    number itself is too large to compute with. A table has accurate size statistics, so Spark also
    knows whether it is small enough to broadcast.
    """
    return store(rows, _step_folder(rows.sparkSession).path)


@contextmanager
def scratch_tables(
    spark: SparkSession, parent: str | None = None
) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the block exits.

    The tables are written to a new folder under ``parent``, or under the shared folder by default.
    """
    folder = WorkFolder(spark, parent, "step") if parent else _step_folder(spark)
    try:
        yield lambda rows: store(rows, f"{folder.path}/{uuid.uuid4().hex}")
    finally:
        folder.remove()


class IterationCheckpointer:
    """Materializes the state of each loop iteration as a table, keeping only the latest."""

    def __init__(self) -> None:
        self._newest: WorkFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state and delete the previous one, which must not be read again."""
        folder = _step_folder(rows.sparkSession)
        materialized_df = store(rows, folder.path)
        self.close()
        self._newest = folder
        return materialized_df

    def close(self) -> None:
        """Delete the latest state."""
        if self._newest:
            self._newest.remove()
            self._newest = None


def _step_folder(spark: SparkSession) -> WorkFolder:
    return WorkFolder(spark, f"{shared_folder(spark).rstrip('/')}/steps", "step")
