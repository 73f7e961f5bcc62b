"""Recovery drill: inject a failure mid-batch, restart the ingestion, and count the output rows."""

from dataclasses import dataclass, field, replace
from functools import reduce
from math import ceil

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.ingestion.delivery import Outputs
from eventlake.ingestion.streams import ingest
from eventlake.schemas import KINDS, ROUTES
from eventlake.sinks.lake import Lake
from eventlake.sources.messages import stream_messages
from eventlake.storage import Location
from eventlake.streaming.runner import Runner


class PlannedOutage(RuntimeError):
    """The failure injected by the recovery drill."""


@dataclass(frozen=True)
class _FailingLake(Lake):
    """A lake sink that fails after ``healthy_loads`` writes, while other sinks remain available."""

    healthy_loads: int = 1
    loads: list[str] = field(default_factory=list)

    def append(self, events: DataFrame, load: str) -> None:
        self.loads.append(load)
        if len(self.loads) > self.healthy_loads:
            raise PlannedOutage(f"the lake refuses load {load}")
        super().append(events, load)


def stream_in_micro_batches(
    messages: DataFrame, feed_dir: Location, min_batches: int
) -> DataFrame:
    """Write messages to ``feed_dir`` and stream them in at least ``min_batches`` micro-batches."""
    rows_per_file = max(1, ceil(messages.count() / min_batches))
    messages.write.option("maxRecordsPerFile", rows_per_file).parquet(feed_dir.uri)
    files_per_batch = max(1, len(feed_dir.children()) // min_batches)
    return stream_messages(
        messages.sparkSession, feed_dir.uri, files_per_increment=files_per_batch
    )


def ingest_until_outage(
    messages: DataFrame, outputs: Outputs, runner: Runner, healthy_batches: int = 1
) -> bool:
    """Ingest until a batch is written to the tables but not the lake; False if input ends first."""
    lake = outputs.lake
    failing_lake = _FailingLake(lake.spark, lake.root, lake.window, healthy_batches)
    try:
        ingest(messages, replace(outputs, lake=failing_lake), runner).awaitTermination()
    except StreamingQueryException as error:
        if PlannedOutage.__name__ not in str(error):
            raise
        return True
    return False


def count_outputs(outputs: Outputs) -> DataFrame:
    """Count the rows in each sink's files, including empty sinks."""
    warehouse = outputs.warehouse
    sink_dfs = {kind.table: warehouse.table(kind).read() for kind in KINDS}
    sink_dfs |= {
        "rejects": warehouse.rejects.read(),
        "dead_letters": outputs.dead_letters.read(),
    }
    counts = [
        df.select(F.lit(sink).alias("sink"), F.count("*").alias("n_rows"))
        for sink, df in sink_dfs.items()
    ]
    lake_counts = [
        F.count_if(F.col("route") == route).alias(f"lake_{route}") for route in ROUTES
    ]
    counts.append(
        outputs.lake.read().agg(*lake_counts).unpivot([], None, "sink", "n_rows")
    )
    return reduce(DataFrame.unionByName, counts)
