"""Check that the lake and the warehouse received the same events."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.times import HOUR, timestamp_lit, window_start
from eventlake.maintenance.merging import EVENT_KEY, event_key_exprs
from eventlake.operators.conformance import conform_lines, identity_columns, is_storable
from eventlake.operators.routing import case_by_kind, table_name
from eventlake.schemas import INGESTION_TIME, EventKind


def reconcile(
    lines: DataFrame, tables: Mapping[EventKind, DataFrame], since: datetime
) -> DataFrame:
    """Count matched, lake-only and table-only records per table and ingestion hour.

    Records are matched on event key and ingestion time. Both sides are unioned and aggregated
    rather than joined, so duplicates are combined before the shuffle and cannot cause key skew.
    """
    ingestion_time = case_by_kind(
        lambda kind: f"`{kind.route}`.{INGESTION_TIME}"
    ).alias(INGESTION_TIME)
    storable_df = conform_lines(lines).filter(is_storable())
    source_dfs = [
        storable_df.select(
            table_name(),
            *identity_columns(),
            ingestion_time,
            F.expr("true AS from_lake"),
        )
    ]
    source_dfs += [
        df.selectExpr(*event_key_exprs(kind), INGESTION_TIME, "false AS from_lake")
        for kind, df in tables.items()
    ]
    records_df = (
        reduce(DataFrame.unionByName, source_dfs)
        .filter(F.col(INGESTION_TIME) >= timestamp_lit(since))
        .groupBy(*EVENT_KEY, INGESTION_TIME)
        .agg(
            F.expr("bool_or(from_lake) AS in_lake"),
            F.expr("bool_or(NOT from_lake) AS in_table"),
        )
    )
    ingestion_hour = window_start(INGESTION_TIME, HOUR).alias("ingestion_hour")
    return records_df.groupBy("table_name", ingestion_hour).agg(
        F.expr("count_if(in_lake AND in_table) AS n_both"),
        F.expr("count_if(NOT in_table) AS n_lake_only"),
        F.expr("count_if(NOT in_lake) AS n_table_only"),
    )
