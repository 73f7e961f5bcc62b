"""Validation results for each feed message. Redeliveries are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.ingestion.delivery import add_ingestion_timestamp
from eventlake.operators.conformance import conform
from eventlake.operators.routing import (
    is_valid,
    may_match_kinds,
    route_messages,
    with_errors,
    with_event_time,
)
from eventlake.operators.validation import ENVELOPE
from eventlake.schemas import ACTIVITY, INVENTORY, ORDERS, EventKind
from eventlake.sinks.warehouse import Warehouse
from eventlake.sources.exports import Exports
from eventlake.storage import Workspace


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event's time and its source field, falling back to the publish time."""
    valid = route_messages(Exports(spark, data_dir).messages()).filter(is_valid())
    times = with_event_time(valid).select(
        "message_id", "route", "event_time", "time_source"
    )
    return times.distinct()


def envelope_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return errors for invalid encoding or JSON, missing or unknown types and non-string times."""
    return _errors_at_stage(Exports(spark, data_dir).messages(), ENVELOPE)


def order_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error for each invalid order."""
    return _errors_of_kind(spark, data_dir, ORDERS)


def inventory_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error for each invalid stock movement."""
    return _errors_of_kind(spark, data_dir, INVENTORY)


def activity_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error for each invalid activity event."""
    return _errors_of_kind(spark, data_dir, ACTIVITY)


def sink_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine valid events that violate their table's schema; return the table and field."""
    warehouse = Warehouse(spark, Workspace.shared(spark) / "warehouse")
    warehouse.quarantine(
        conform(add_ingestion_timestamp(Exports(spark, data_dir).messages()))
    )
    return (
        warehouse.rejects.read()
        .select("message_id", "table_name", "bad_field")
        .distinct()
    )


def _errors_of_kind(spark: SparkSession, data_dir: str, kind: EventKind) -> DataFrame:
    return _errors_at_stage(
        Exports(spark, data_dir).messages().filter(may_match_kinds(kind)), kind.route
    )


def _errors_at_stage(messages: DataFrame, stage: str) -> DataFrame:
    invalid = with_errors(route_messages(messages)).filter(
        F.col("error_stage") == stage
    )
    return invalid.select("message_id", "error_type", "error_message").distinct()
