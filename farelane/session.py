"""SparkSession creation and utilities. Library functions accept any session."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and the shared folder come from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_CONF, **(conf or {})}
    )
    return builder.getOrCreate()


def with_session_conf(df: DataFrame, conf: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to an isolated session, so ``conf`` does not affect other queries.

    The new session inherits the caller's configuration, with ``conf`` applied as overrides.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    new_session = spark.newSession()
    inherited_conf = spark.conf.getAll.items() - new_session.conf.getAll.items()
    for key, value in {**dict(inherited_conf), **conf}.items():
        if (
            new_session.conf.isModifiable(key)
            or not key.startswith("spark.")
            or key in conf
        ):
            new_session.conf.set(key, value)
    # Dropping a view uncaches its plan. The no-op filter makes that plan differ from the caller's.
    df.filter("true").createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def worker_count(spark: SparkSession) -> int:
    """Return the configured executor count, falling back to the default parallelism."""
    num_executors = int(spark.conf.get("spark.executor.instances", "0"))
    return num_executors or spark.sparkContext.defaultParallelism


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so small jobs and file operations overlap.

    The threads inherit the caller's job group and tags. Waits for all items to finish before
    raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
