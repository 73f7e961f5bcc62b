"""Deduplicate events, including those resent with a new message id or different formatting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventlake.operators.conformance import conform, identity_columns, is_storable
from eventlake.schemas import MESSAGE_SCHEMA
from eventlake.sinks.tables import DayTable
from eventlake.storage import Location
from eventlake.streaming.runner import Runner

IDENTITY_COLUMNS = ("route", "event_id", "detail", "event_time")

_IDENTITY_SCHEMA = "route string, event_id string, detail string, event_time timestamp"


def unique_events_table(spark: SparkSession, location: Location) -> DayTable:
    """Return the table of full messages and identity columns, readable as a feed by other jobs."""
    schema = StructType([*MESSAGE_SCHEMA, *StructType.fromDDL(_IDENTITY_SCHEMA)])
    layout = "event_time", "event_day", ("event_time",)
    return DayTable(spark, location, schema, *layout, followed=True)


def drop_resent(
    messages: DataFrame, target: DayTable, runner: Runner
) -> StreamingQuery:
    """Insert one message for each storable event that is not already in ``target``.

    Deduplication uses the target table instead of streaming state. Event time is part of the key,
    so lookups only need to check that time, and duplicates may arrive arbitrarily late.
    """
    storable = conform(messages).filter(is_storable())
    events = storable.select(*MESSAGE_SCHEMA.names, "route", *identity_columns())
    return runner.start(
        events,
        lambda batch_df, load_id: target.insert_missing(
            batch_df, IDENTITY_COLUMNS, load_id
        ),
    )
