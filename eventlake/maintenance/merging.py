"""Backfill missing warehouse events from archive files or the lake."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.ingestion.delivery import unrouted_payload
from eventlake.operators.conformance import conform_lines, is_storable, to_table_rows
from eventlake.operators.routing import with_errors
from eventlake.schemas import INGESTION_TIME, ROUTES, EventKind
from eventlake.session import cached, run_in_parallel, materialise
from eventlake.sinks.dead_letters import DeadLetters
from eventlake.sinks.warehouse import Warehouse

EVENT_KEY = ("table_name", "event_id", "detail", "event_time")


def event_key_exprs(kind: EventKind) -> list[str]:
    """Return SQL expressions that alias a table's name and key columns to ``EVENT_KEY``."""
    source_exprs = [f"'{kind.table}'", *kind.identity]
    return [f"{expr} AS {name}" for expr, name in zip(source_exprs, EVENT_KEY)]


def merge_archive(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert the events in ``lines`` that are missing from the tables, with a new ingestion time.

    Returns each inserted event key with its ingestion time and source line count, ``n_lines``.
    """
    storable_df = conform_lines(lines, warehouse.kinds()).filter(is_storable())
    events = storable_df.select("route", "bad_field", *ROUTES)
    with cached(
        events.withColumn(INGESTION_TIME, F.current_timestamp())
    ) as timestamped_df:
        return _insert_all_missing(timestamped_df, warehouse)


def restore_from_lake(
    lines: DataFrame, warehouse: Warehouse, dead_letters: DeadLetters, load_id: str
) -> DataFrame:
    """Like ``merge_archive``, but keep each event's earliest ingestion time from the lake.

    Lines that do not conform to the schema are quarantined, and truncated or invalid lines go to
    ``dead_letters``. Both writes happen once per ``load_id``.
    """
    events = with_errors(conform_lines(lines, warehouse.kinds())).select(
        "file_name",
        "route",
        "bad_field",
        "error_type",
        "error_message",
        *ROUTES,
        unrouted_payload(),
    )
    with cached(events):
        restored_df = _insert_all_missing(events, warehouse)
        sink_input_df = events.selectExpr(
            "*",
            "bigint(NULL) AS message_id",
            "file_name AS origin",
            f"current_timestamp() AS {INGESTION_TIME}",
        )
        error_sinks = [warehouse.quarantine, dead_letters.publish]
        run_in_parallel(
            warehouse.spark, lambda sink: sink(sink_input_df, load_id), error_sinks
        )
    return restored_df


def _insert_all_missing(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    insert = partial(_insert_missing, events, warehouse)
    return reduce(
        DataFrame.unionByName,
        run_in_parallel(warehouse.spark, insert, warehouse.kinds()),
    )


def _insert_missing(
    events: DataFrame, warehouse: Warehouse, kind: EventKind
) -> DataFrame:
    ingestion_time = F.col(INGESTION_TIME)
    earliest_row = F.min_by(
        F.struct(*kind.schema.names), F.struct(ingestion_time.isNull(), ingestion_time)
    )
    candidates_df = (
        to_table_rows(events, kind)
        .groupBy(*kind.identity)
        .agg(earliest_row.alias("row"), F.count("*").alias("n_lines"))
        .select("row.*", "n_lines")
    )
    table = warehouse.table(kind)
    with cached(candidates_df):
        missing_df = materialise(table.lacking(candidates_df, kind.identity))
    table.append(missing_df)
    return missing_df.selectExpr(*event_key_exprs(kind), INGESTION_TIME, "n_lines")
