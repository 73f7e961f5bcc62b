"""Evolve table schemas to include new producer fields, and backfill them from the lake.

New columns are lenient: a value of the wrong type is stored as null, so schema evolution never
makes a table reject an event it previously accepted. The lake keeps every value regardless.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from eventlake.functions import json_values as J
from eventlake.monitoring.drift import (
    explode_fields,
    is_declared,
    extract_payload_fields,
)
from eventlake.operators.conformance import conform_lines, is_storable, to_table_rows
from eventlake.operators.routing import is_valid, route_messages, table_name
from eventlake.schemas import (
    INGESTION_TIME,
    ROUTES,
    EventKind,
    is_lenient,
    lenient_field,
    nested_fields,
)
from eventlake.session import cached, run_in_parallel, materialise
from eventlake.sinks.lake import LINEAGE
from eventlake.sinks.warehouse import Warehouse
from eventlake.storage import RemoveFn

# This many new fields means a producer is using data values as keys, which must not become columns.
COLUMN_LIMIT = 10_000

FIELD_KEY = ["table_name", "parent", "field"]

_VALID_NAME_PATTERN = r"^[A-Za-z][A-Za-z0-9_]*\z"
_NARROWEST_TYPE_SQL = """
    CASE WHEN types = array('boolean') THEN 'boolean'
         WHEN types = array('integer') THEN 'bigint'
         WHEN types IN (array('number'), array('integer', 'number')) THEN 'double'
         ELSE 'string' END"""


def propose_columns(
    messages_df: DataFrame, kinds: Sequence[EventKind], min_sightings: int = 1
) -> DataFrame:
    """Return a ``decision`` for each field in valid messages that is missing from their table.

    ``add`` comes with the narrowest ``data_type`` that fits all observed values; arrays, objects
    and mixed types are stored as strings. The other decisions are ``unusable_name``, ``name_clash``
    (column names are case-insensitive), ``always_null``, and ``too_rare`` (fewer than
    ``min_sightings`` occurrences).
    """
    unknown_fields_df = _find_unknown_fields(messages_df, kinds)
    evaluated_df = materialise(
        unknown_fields_df.withColumn(
            "objection", _rejection_reason(kinds, min_sightings)
        )
    )
    return evaluated_df.selectExpr(
        *FIELD_KEY,
        "n_sightings",
        "coalesce(objection, 'add') AS decision",
        f"if(objection IS NULL, {_NARROWEST_TYPE_SQL}, NULL) AS data_type",
    )


def add_columns(
    warehouse: Warehouse, proposals_df: DataFrame, absurd: int = COLUMN_LIMIT
) -> None:
    """Add all accepted columns, or raise without adding any if there are ``absurd`` or more.

    Jobs begin populating the new columns the next time they start.
    """
    additions = sorted(proposals_df.filter("decision = 'add'").take(absurd))
    if len(additions) == absurd:
        raise ValueError(
            f"{absurd} or more new columns are proposed; choose among them"
        )
    for kind in warehouse.kinds():
        table_additions = [
            addition for addition in additions if addition.table_name == kind.table
        ]
        warehouse.table(kind).evolve(reduce(_with_field, table_additions, kind.schema))


def backfill_from_lake(
    warehouse: Warehouse, lines: DataFrame, remove: RemoveFn
) -> None:
    """Backfill added fields in existing rows from the corresponding lake lines.

    Lines are joined to rows on all original columns, including ingestion time. Only days for which
    the lake has a value for an added field are rewritten. No rows are inserted or deleted.
    """
    kinds = warehouse.kinds()
    storable_df = conform_lines(lines, kinds).filter(is_storable())
    with cached(storable_df.select("route", "bad_field", *ROUTES)) as events:
        backfill = partial(_backfill_table, warehouse, events, remove)
        run_in_parallel(warehouse.spark, backfill, filter(added_fields, kinds))


def added_fields(kind: EventKind) -> dict[tuple[str, str], str]:
    """Map each added field's (parent, name) to a SQL predicate that checks it is populated."""
    predicates = {}
    for field in kind.schema:
        if _is_added_field(field):
            predicates["", field.name] = f"`{field.name}` IS NOT NULL"
        for nested_field in filter(_is_added_field, nested_fields(field.dataType)):
            field_path = f"{field.name}.`{nested_field.name}`"
            is_array = isinstance(field.dataType, ArrayType)
            has_value = (
                f"size(array_compact({field_path})) > 0"
                if is_array
                else f"{field_path} IS NOT NULL"
            )
            predicates[field.name, nested_field.name] = has_value
    return predicates


def count_populated_rows(warehouse: Warehouse, count_column: str) -> DataFrame:
    """Snapshot the number of rows in which each added field is populated, as ``count_column``."""
    array_type = f"array<struct<parent: string, field: string, {count_column}: bigint>>"

    def count_for_table(kind: EventKind) -> DataFrame:
        structs_sql = ", ".join(
            f"struct('{parent}', '{field}', count_if({has_value}))"
            for (parent, field), has_value in added_fields(kind).items()
        )
        counts_expr = F.expr(f"cast(array({structs_sql}) AS {array_type}) AS fields")
        totals_df = warehouse.table(kind).read().agg(counts_expr)
        return totals_df.select(
            F.lit(kind.table).alias("table_name"), F.inline("fields")
        )

    count_dfs = run_in_parallel(warehouse.spark, count_for_table, warehouse.kinds())
    return materialise(reduce(DataFrame.unionByName, count_dfs))


def _find_unknown_fields(
    messages_df: DataFrame, kinds: Sequence[EventKind]
) -> DataFrame:
    def build_type_sql(value: str) -> str:
        return f"if(schema_of_variant({value}) = 'BIGINT', 'integer', {J.json_type(value)})"

    valid_df = route_messages(messages_df).filter(is_valid())
    schema_groups = valid_df.groupBy(
        F.col("route").alias("event_type"),
        table_name(),
        extract_payload_fields(build_type_sql),
    )
    return (
        explode_fields(schema_groups.count())
        .filter(~is_declared(kinds) & ~F.col("field").isin(*LINEAGE))
        .groupBy("event_type", *FIELD_KEY)
        .agg(
            F.expr("sum(count) AS n_sightings"),
            F.expr("sort_array(collect_set(nullif(json_type, 'null'))) AS types"),
        )
    )


def _rejection_reason(kinds: Sequence[EventKind], min_sightings: int) -> Column:
    name_window = Window.partitionBy("table_name", "parent", F.lower("field"))
    is_case_duplicate = (
        F.row_number().over(name_window.orderBy(F.desc("n_sightings"), "field")) > 1
    )
    is_day_column = F.lower("field").isin([kind.day_column for kind in kinds])
    is_existing_column = is_declared(kinds, ignore_case=True) | is_day_column
    return (
        F.when(~F.col("field").rlike(_VALID_NAME_PATTERN), "unusable_name")
        .when(is_existing_column | is_case_duplicate, "name_clash")
        .when(F.size("types") == 0, "always_null")
        .when(F.col("n_sightings") < min_sightings, "too_rare")
    )


def _is_added_field(field: StructField) -> bool:
    return is_lenient(field) and field.name != INGESTION_TIME


def _with_field(schema: StructType, addition: Row) -> StructType:
    new_field = lenient_field(addition.field, DataType.fromDDL(addition.data_type))

    def append_field(data_type: DataType) -> DataType:
        if isinstance(data_type, ArrayType):
            return ArrayType(append_field(data_type.elementType))
        return StructType([*data_type, new_field])

    if not addition.parent:
        return append_field(schema)
    parent = schema[addition.parent]
    updated_parent = StructField(
        parent.name, append_field(parent.dataType), parent.nullable
    )
    return StructType(
        [updated_parent if field is parent else field for field in schema]
    )


def _original_struct_sql(prefix: str, data_type: DataType) -> str:
    """Build SQL for a struct of the fields that ``data_type`` had before schema evolution."""

    def build_field_sql(field: StructField) -> str:
        if isinstance(field.dataType, ArrayType):
            return f"transform({field.name}, item -> {_original_struct_sql('item.', field.dataType)})"
        if isinstance(field.dataType, StructType):
            return _original_struct_sql(f"{field.name}.", field.dataType)
        return prefix + field.name

    return f"struct({', '.join(build_field_sql(f) for f in nested_fields(data_type) if not _is_added_field(f))})"


def _backfill_table(
    warehouse: Warehouse, events: DataFrame, remove: RemoveFn, kind: EventKind
) -> None:
    field_predicates = added_fields(kind)
    evolved_columns = sorted({parent or name for parent, name in field_predicates})
    join_key = F.expr(_original_struct_sql("", kind.schema)).alias("_original")
    populated_df = to_table_rows(events, kind).filter(
        " OR ".join(field_predicates.values())
    )
    dates_df = populated_df.select(F.to_date(kind.time_field).cast("string")).distinct()
    backfill_df = populated_df.groupBy(join_key).agg(
        F.max(F.struct(*evolved_columns)).alias("_fill")
    )

    def apply_backfill(df: DataFrame) -> DataFrame:
        new_values = F.col("_fill")
        updates = {
            name: F.when(new_values.isNull(), F.col(name)).otherwise(new_values[name])
            for name in evolved_columns
        }
        return (
            df.select("*", join_key)
            .join(backfill_df, "_original", "left")
            .withColumns(updates)
        )

    warehouse.table(kind).rewrite(
        apply_backfill, remove, days=[day for (day,) in dates_df.collect()]
    )
