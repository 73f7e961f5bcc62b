"""Drain the backlog of messages retained during an outage, in row-limited increments."""

import json
import logging
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.ingestion.delivery import (
    Outputs,
    deliver,
    prepare_for_sinks,
    add_ingestion_timestamp,
)
from eventlake.ingestion.streams import STREAM_FEED, ingest
from eventlake.schemas import MESSAGE_SCHEMA, RECEIPT_SCHEMA
from eventlake.session import broadcast_if_small, cached, configure, materialise
from eventlake.sinks.counters import RunMode
from eventlake.sources.messages import (
    BatchLimits,
    is_topic,
    source_position_columns,
    stream_feed,
    stream_messages,
)
from eventlake.storage import Location
from eventlake.streaming.runner import Runner

log = logging.getLogger(__name__)

_NUMBERED_RECEIPTS = StructType([*RECEIPT_SCHEMA]).add("increment_no", "integer")
_POLL_SECONDS = 1


@dataclass(frozen=True)
class Backlog:
    """Messages in a Parquet feed or topic not yet consumed by a drain checkpointed in ``folder``."""

    spark: SparkSession
    source: str
    folder: Location

    @property
    def runner(self) -> Runner:
        return Runner(self.folder / "draining")

    def drain(self, outputs: Outputs, limits: BatchLimits = BatchLimits()) -> None:
        """Ingest all pending messages, at most ``limits.messages`` rows at a time, then stop.

        Each increment is written to all outputs and reported before the next starts. An interrupted
        job can be restarted with any limit without losing or duplicating rows.
        """
        if limits.messages <= 0:
            raise ValueError("an increment must be allowed at least one message")
        drain = self._drain_topic if is_topic(self.source) else self._drain_files
        drain(outputs, limits, self.runner)

    def reports(self) -> DataFrame:
        """Return the backlog left after each increment. ``oldest_waiting`` is null for topics."""
        schema = "increment_no int, n_waiting long, oldest_waiting long"
        reports_df = self.spark.read.json(
            (self.folder / "reports").create().uri, schema
        )
        return reports_df.withColumn(
            "oldest_waiting", F.timestamp_micros("oldest_waiting")
        )

    def _drain_topic(
        self, outputs: Outputs, limits: BatchLimits, runner: Runner
    ) -> None:
        query = ingest(
            stream_messages(self.spark, self.source, increments=limits), outputs, runner
        )
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_POLL_SECONDS)
            for progress in (
                json.loads(update.json) for update in query.recentProgress
            ):
                if progress["numInputRows"]:
                    self._report(
                        progress["batchId"] + 1, get_consumer_lag(progress), None
                    )

    def _drain_files(
        self, outputs: Outputs, limits: BatchLimits, runner: Runner
    ) -> None:
        """Drain a Parquet feed. Spark reads whole files, so micro-batches are split by row number."""
        reader = configure(self.spark).read.schema(MESSAGE_SCHEMA)
        feed_df = reader.parquet(self.source, recursiveFileLookup=True)
        file_col, _ = source_position_columns()
        file_stats_df = materialise(
            feed_df.select(file_col, "publish_time")
            .groupBy("file")
            .agg(*_backlog_aggregates())
        )
        stream_df = stream_feed(self.spark, self.source, None, limits.file_bytes)
        timestamped_df = stream_df.withColumn("taken_at", F.current_timestamp())
        process_batch = partial(self._work_off, outputs, file_stats_df, limits.messages)
        runner.start(timestamped_df, process_batch).awaitTermination()

    def _work_off(
        self,
        outputs: Outputs,
        file_stats_df: DataFrame,
        max_rows: int,
        batch_df: DataFrame,
        load: str,
    ) -> None:
        kinds = outputs.warehouse.kinds()
        receipts = outputs.warehouse.receipts(STREAM_FEED)
        receipts.create()
        receipts.evolve(_NUMBERED_RECEIPTS)
        counter_sink = outputs.counter(STREAM_FEED, RunMode.STREAM)
        sinks = [*outputs.sinks(kinds).values(), receipts.append, counter_sink]
        with cached(batch_df):
            numbered_df = self._numbered(batch_df, load, max_rows)
            increments = sorted(
                numbered_df.groupBy("increment_no")
                .agg(*_backlog_aggregates())
                .collect()
            )
            plans_df = self.spark.read.json(
                (self.folder / "cuts").uri, "files array<string>"
            )
            unread_df = file_stats_df.join(
                plans_df.selectExpr("explode(files) AS file"), "file", "left_anti"
            )
            unread_stats = unread_df.selectExpr(
                "zeroifnull(sum(n)) AS n", "min(oldest) AS oldest"
            ).first()
            for n_done, (increment_no, *_) in enumerate(increments, 1):
                increment_df = add_ingestion_timestamp(
                    numbered_df.filter(F.col("increment_no") == increment_no),
                    F.col("taken_at"),
                )
                events = prepare_for_sinks(increment_df, kinds).withColumn(
                    "increment_no", F.lit(increment_no)
                )
                deliver(events, f"{load}-{increment_no}", sinks)
                pending = [
                    stats for stats in (*increments[n_done:], unread_stats) if stats.n
                ]
                oldest_micros = min((stats.oldest for stats in pending), default=None)
                self._report(
                    increment_no, sum(stats.n for stats in pending), oldest_micros
                )

    def _numbered(self, batch_df: DataFrame, load: str, max_rows: int) -> DataFrame:
        """Add ``increment_no``, oldest file first. The split plan is saved so retries reuse it."""
        plan_file = self.folder / "cuts" / f"{load}.json"
        if not plan_file.exists():
            file_stats = (
                batch_df.groupBy("file")
                .agg(*_backlog_aggregates())
                .orderBy("oldest", "file")
                .collect()
            )
            offsets = accumulate((row.n for row in file_stats[:-1]), initial=0)
            first_increment = len((self.folder / "reports").children()) + 1
            file_offsets = {
                "files": [row.file for row in file_stats],
                "starts": [*offsets],
            }
            plan_file.write_json(
                {"first": first_increment, "limit": max_rows, **file_offsets}
            )
        plan = plan_file.read_json()
        file_offsets = zip(plan["files"], plan["starts"])
        offsets = self.spark.createDataFrame(file_offsets, "file string, at long")
        increment_no = F.expr(
            f"int({plan['first']} + (at + row_no) div {plan['limit']})"
        )
        return batch_df.join(broadcast_if_small(offsets), "file").withColumn(
            "increment_no", increment_no
        )

    def _report(
        self, increment_no: int, n_waiting: int, oldest_micros: int | None
    ) -> None:
        report_file = self.folder / "reports" / f"{increment_no:08d}.json"
        if not report_file.exists():
            metrics = {
                "increment_no": increment_no,
                "n_waiting": n_waiting,
                "oldest_waiting": oldest_micros,
            }
            report_file.write_json(metrics)
            log.info("after increment %d, %d messages wait", increment_no, n_waiting)


def get_consumer_lag(progress: dict) -> int:
    """Return the total consumer lag across partitions from a streaming progress report."""
    (source,) = progress["sources"]
    return sum(
        max(0, latest_offset - source["endOffset"].get(topic, {}).get(partition, 0))
        for topic, partitions in source["latestOffset"].items()
        for partition, latest_offset in partitions.items()
    )


def read_numbered_receipts(outputs: Outputs) -> DataFrame:
    """Read the receipts of messages drained from files, each with its ``increment_no``."""
    receipts_df = outputs.warehouse.receipts(STREAM_FEED).read()
    return receipts_df.to(_NUMBERED_RECEIPTS).filter("increment_no IS NOT NULL")


def _backlog_aggregates() -> list[Column]:
    return [F.expr("count(*) AS n"), F.expr("min(unix_micros(publish_time)) AS oldest")]
