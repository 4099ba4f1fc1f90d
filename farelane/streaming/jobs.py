"""Start and await streaming jobs.

A job stores its output ``table`` and its checkpoints in one folder. When restarted on the same
folder, it resumes from its checkpoint without losing or duplicating rows.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelane.session import with_session_conf

# For state bounded by the date range. Trips are partially aggregated map-side, so more state
# partitions would only add files to every commit.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}

# All jobs emit their changes immediately, so no-data micro-batches would produce no output.
_BASE_STREAM_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a function that reads the current contents of its table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the query terminates and return its output table."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()


def stream_writer(
    df: DataFrame, state_conf: Mapping[str, str] | None = None
) -> DataStreamWriter:
    """Return a stream writer in an isolated session, so its config affects no other query."""
    return with_session_conf(
        df, {**_BASE_STREAM_CONF, **(state_conf or {})}
    ).writeStream


def start_query(
    writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start the query with a trigger interval such as ``"5 minutes"``, or else ``availableNow``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(checkpointLocation=f"{folder}/checkpoint")
