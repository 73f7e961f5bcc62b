"""Per-batch counters for ingestion runs, readable while a run is in progress."""

import logging
from dataclasses import dataclass
from datetime import datetime, timezone
from enum import StrEnum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.conformance import is_storable, is_nonconforming
from eventlake.operators.routing import COUNTER_NAMES, route_counts
from eventlake.storage import Location

log = logging.getLogger(__name__)

METRIC_NAMES = ("n_read", *COUNTER_NAMES, "n_stored", "n_unfit")


class RunMode(StrEnum):
    STREAM = auto()
    EXACTLY_ONCE = auto()
    BACKFILL = auto()
    REPLAY = auto()
    REPROCESS = auto()


@dataclass(frozen=True)
class CounterStore:
    """Stores counters as one small JSON file per batch. Multiple runs may share the folder."""

    spark: SparkSession
    folder: Location

    def record(
        self, events_df: DataFrame, load_id: str, mode: RunMode = RunMode.STREAM
    ) -> None:
        """Store and log the counts of prepared events. Idempotent per ``load_id``."""
        file = self.folder / f"{load_id}.json"
        if not file.exists():
            outcome_counts = F.count_if(is_storable()), F.count_if(is_nonconforming())
            metrics_row = events_df.agg(
                F.count("*"), *route_counts(), *outcome_counts
            ).first()
            counts = dict(zip(METRIC_NAMES, metrics_row))
            now = datetime.now(timezone.utc).isoformat(timespec="milliseconds")
            file.write_json(
                {"run_mode": mode, "load": load_id, "counted_at": now, **counts}
            )
            log.info("%s increment %s: %s", mode, load_id, counts)

    def read(self) -> DataFrame:
        metrics_ddl = ", ".join(f"{name} long" for name in METRIC_NAMES)
        schema = f"run_mode string, load string, counted_at timestamp, {metrics_ddl}"
        return self.spark.read.json(self.folder.create().uri, schema, mode="FAILFAST")

    def totals(self) -> DataFrame:
        """Return cumulative counts per run mode, with zeros for modes that have no messages."""
        modes = F.explode(F.lit([mode.value for mode in RunMode])).alias("run_mode")
        df = self.read().unionByName(
            self.spark.range(1).select(modes), allowMissingColumns=True
        )
        sums = [F.zeroifnull(F.sum(name)).alias(name) for name in METRIC_NAMES]
        return df.groupBy("run_mode").agg(*sums)
