"""Named views with exact metrics for the three dashboards, updated by new data and a clock."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.functions.times import epoch_micros
from eventlake.reports.dashboards import DASHBOARDS, register_views, view_name
from eventlake.schemas import EventKind
from eventlake.sinks.warehouse import Warehouse
from eventlake.storage import Location, unique_name
from eventlake.streaming.runner import Runner


class Clock:
    """A persisted, monotonic clock. Views that query it are empty until it is set."""

    def __init__(self, spark: SparkSession, folder: Location):
        self.spark = spark
        self.folder = folder
        self.view = f"clock_{unique_name()}"
        spark.read.json(folder.create().uri, "micros long").createTempView(self.view)

    def now(self) -> Column:
        return F.expr(f"(SELECT timestamp_micros(max(micros)) FROM {self.view})")

    def advance_to(self, timestamp: datetime) -> None:
        timestamp_file = self.folder / f"{epoch_micros(timestamp)}.json"
        if not timestamp_file.exists():
            timestamp_file.write_json({"micros": epoch_micros(timestamp)})
        self.spark.catalog.refreshTable(self.view)


class PublishedDashboards:
    """Registers a warehouse's dashboard views once. Without a ``clock`` they use wall-clock time.

    Views are stateless and read only the day partitions in their lookback window. Rows expire by
    their own timestamp even when no data arrives, and no read depends on an earlier one.
    """

    def __init__(
        self, warehouse: Warehouse, clock: Clock | None = None, prefix: str = ""
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.prefix = prefix
        self.views = register_views(warehouse, clock and clock.now(), prefix)

    def track(
        self, kind: EventKind, stream_df: DataFrame, runner: Runner
    ) -> StreamingQuery:
        """Append a stream to its table exactly once, refreshing views after each micro-batch."""

        def process_batch(batch_df: DataFrame, load_id: str) -> None:
            self.warehouse.table(kind).append(batch_df, load_id)
            self.refresh(kind)

        return runner.start(stream_df, process_batch)

    def refresh(self, kind: EventKind) -> None:
        """Refresh the file listings of a table's views. Required after another job writes to it."""
        for view in self.views[kind.table]:
            self.spark.catalog.refreshTable(view)

    def read(self) -> DataFrame:
        """Union all three views, adding a ``dashboard`` column and nulls for missing columns."""
        dashboard_dfs = [
            self.spark.table(view_name(name, self.prefix)).selectExpr(
                f"'{name}' AS dashboard", "*"
            )
            for name in DASHBOARDS
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dashboard_dfs
        )
