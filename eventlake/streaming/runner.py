"""Run streaming queries in micro-batches, with load IDs that are stable across restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventlake.sinks.keyed import DELETED, KeyedTable
from eventlake.storage import Location, unique_name

# Processes one micro-batch. An interrupted batch is replayed with the same rows and load ID.
BatchHandler = Callable[[DataFrame, str], object]

_JOB_FILE = "job.json"


@dataclass(frozen=True)
class Runner:
    """Runs a streaming job with a given checkpoint location and trigger.

    If the trigger interval ``every`` is set, the job runs until stopped. Otherwise it processes
    all available input and terminates.
    """

    checkpoint: Location
    every: timedelta | None = None

    @property
    def has_started(self) -> bool:
        """Whether a job has already used this checkpoint location."""
        return (self.checkpoint / _JOB_FILE).exists()

    def start(
        self, stream: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its load ID."""
        job_name = self._job_name()
        writer = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint.uri)
            .foreachBatch(
                lambda batch, batch_id: handler(batch, f"{job_name}-{batch_id:08d}")
            )
        )
        if self.every is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{self.every.total_seconds()} seconds"
        ).start()

    def keep_current(
        self, aggregate: DataFrame, result: KeyedTable, key_columns: Sequence[str]
    ) -> StreamingQuery:
        """Store a streaming aggregate in ``result``, upserting the groups that change."""

        def upsert_batch(batch: DataFrame, load_id: str) -> None:
            if not result.upsert(batch, load_id):
                # Already committed before the restart, but Spark only saves state for rows that
                # are consumed, so force evaluation with a no-op write.
                batch.write.format("noop").mode("append").save()

        result.create(aggregate.drop(DELETED).schema, key_columns)
        return self.start(aggregate, upsert_batch, mode="update")

    def _job_name(self) -> str:
        """Get or create the job name that keeps load IDs unique among jobs sharing a sink."""
        job_file = self.checkpoint / _JOB_FILE
        if not job_file.exists():
            job_file.write_json({"name": unique_name()})
        return job_file.read_json()["name"]
