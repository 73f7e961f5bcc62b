"""Roll back a faulty release by quarantining the data in an ingestion time range."""

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions import json_values as J
from eventlake.functions.times import timestamp_lit, parse_iso_time
from eventlake.operators.routing import with_pushdown_barrier
from eventlake.schemas import INGESTION_TIME, KINDS
from eventlake.session import run_in_parallel, materialise
from eventlake.sinks.lake import Lake
from eventlake.sinks.tables import DayTable
from eventlake.sinks.text_folders import TextFolder
from eventlake.sinks.warehouse import Warehouse
from eventlake.storage import RemoveFn


def roll_back(
    warehouse: Warehouse,
    lake: Lake,
    start: datetime,
    end: datetime,
    remove: RemoveFn,
    file_name_fn: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Move rows and lines with an ingestion time in ``[start, end)`` to their store's quarantine.

    Rows with a null ingestion time are kept, as are lines that are not JSON objects with a
    parseable one. Records are removed and quarantined in the same swap, so an interruption cannot
    lose or duplicate them. Journals and receipts are historical records and are left unchanged.

    Returns ``n_withdrawn`` and ``n_left`` for each affected day partition and lake file.
    Files that ``file_name_fn`` maps to the same name, such as volumes, are reported together.
    """
    predicate = (F.col(INGESTION_TIME) >= timestamp_lit(start)) & (
        F.col(INGESTION_TIME) < timestamp_lit(end)
    )
    jobs = [
        partial(_roll_back_lake, lake, file_name_fn("file_name"), predicate, remove)
    ]
    jobs += [
        partial(_roll_back_table, warehouse.table(kind), kind.table, predicate, remove)
        for kind in KINDS
    ]
    reports = run_in_parallel(warehouse.spark, call, jobs)
    report_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), reports
    )
    return report_df.select("store", "event_day", "file_name", "n_withdrawn", "n_left")


def _roll_back_table(
    table: DayTable, name: str, predicate: Column, remove: RemoveFn
) -> DataFrame:
    table.finish_rewrites(remove)
    removed_counts_df = materialise(
        _count_by_key(table.read().filter(predicate), table.day_column, "n_withdrawn")
    )
    affected_days = table.days_of(removed_counts_df)
    table.withdraw(predicate, remove, affected_days)
    remaining_df = table.read().filter(
        F.col(table.day_column).cast("string").isin(affected_days)
    )
    report_df = _report(name, removed_counts_df, remaining_df, table.day_column)
    return report_df.withColumnRenamed(table.day_column, "event_day")


def _roll_back_lake(
    lake: Lake, name: Column, predicate: Column, remove: RemoveFn
) -> DataFrame:
    def find_matches(lines: DataFrame) -> DataFrame:
        parsed_df = J.parse_json(lines.withColumn("data", F.col("line").cast("binary")))
        ingestion_time = F.expr(
            parse_iso_time(J.as_string(J.get_path(INGESTION_TIME)))
        ).alias(INGESTION_TIME)
        return with_pushdown_barrier(
            parsed_df.select(*lines.columns, ingestion_time), INGESTION_TIME
        ).filter(predicate)

    folder = TextFolder(lake.spark, lake.root)
    removed_df = folder.drop_lines(find_matches, remove, quarantine=True).withColumn(
        "file_name", name
    )
    removed_counts_df = _count_by_key(removed_df, "file_name", "n_withdrawn")
    remaining_df = folder.lines_of(
        removed_counts_df.select("file_name"), name
    ).withColumn("file_name", name)
    return _report("lake", removed_counts_df, remaining_df, "file_name")


def _count_by_key(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias(name))


def _report(
    store: str, removed_counts_df: DataFrame, remaining_df: DataFrame, key: str
) -> DataFrame:
    counts_df = removed_counts_df.join(
        _count_by_key(remaining_df, key, "n_left"), key, "left"
    ).fillna(0)
    return materialise(counts_df.withColumn("store", F.lit(store)))
