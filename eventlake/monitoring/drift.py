"""Detect schema drift: profile payload fields and JSON types, and flag undeclared fields."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from eventlake.functions import json_values as J
from eventlake.operators.routing import with_pushdown_barrier
from eventlake.schemas import KINDS, ROUTES, EventKind, nested_fields

_OBJECT = "map<string, variant>"
_NESTED_FIELDS = [
    field for kind in KINDS for field in kind.schema if nested_fields(field.dataType)
]


def extract_payload_fields(type_of: Callable[[str], str] = J.json_type) -> Column:
    """Return ``fields``, the distinct (parent, field, json_type) structs of a parsed message.

    Covers top-level keys, whose parent is the empty string, and nested objects in the table schemas.
    """

    def build_fields_expr(map_expr: str, parent: str) -> str:
        struct_fields = f"'{parent}' AS parent, entry.key AS field, {type_of('entry.value')} AS json_type"
        return f"coalesce(transform(map_entries({map_expr}), entry -> struct({struct_fields})), array())"

    field_arrays = [build_fields_expr(J.get_path(as_type=_OBJECT), "")]
    for field in _NESTED_FIELDS:
        if isinstance(field.dataType, ArrayType):
            objects = J.get_path(field.name, as_type=f"array<{_OBJECT}>")
            per_object = f"transform({objects}, object -> {build_fields_expr('object', field.name)})"
            field_arrays.append(
                f"coalesce(array_distinct(flatten({per_object})), array())"
            )
        else:
            field_arrays.append(
                build_fields_expr(J.get_path(field.name, as_type=_OBJECT), field.name)
            )
    return F.expr(f"concat({', '.join(field_arrays)}) AS fields")


def explode_fields(df: DataFrame) -> DataFrame:
    """Explode the ``fields`` array, which is never empty, into one row per field."""
    # With plain inline, Spark would evaluate each message's fields twice more to check for emptiness.
    return df.select("*", F.inline_outer("fields"))


def is_declared(
    kinds: Sequence[EventKind] = KINDS, ignore_case: bool = False
) -> Column:
    """Return whether the table schema for ``event_type`` declares ``field`` under ``parent``."""
    field_expr, normalize_case = (
        ("lower(field)", str.lower) if ignore_case else ("field", str)
    )
    parents = [(kind.route, "", kind.schema) for kind in kinds]
    parents += [(kind.route, f.name, f.dataType) for kind in kinds for f in kind.schema]
    predicates = [
        f"event_type = '{route}' AND parent = '{parent}'"
        f" AND {field_expr} IN ({J.listed(normalize_case(field.name) for field in nested_fields(data_type))})"
        for route, parent, data_type in parents
        if nested_fields(data_type)
    ]
    return F.expr(" OR ".join(predicates))


def detect_schema_drift(
    messages: DataFrame, kinds: Sequence[EventKind] = KINDS
) -> DataFrame:
    """Count messages, valid or not, per event type, field and JSON type, with their time range."""
    event_type = F.expr(J.get_path("event_type", as_type="string"))
    parsed = J.parse_json(messages).withColumn("event_type", event_type)
    known_events = with_pushdown_barrier(parsed, "event_type").filter(
        F.col("event_type").isin(*ROUTES)
    )
    # Most messages share a few schemas, so aggregate by schema before exploding the fields.
    schema_counts = known_events.groupBy("event_type", extract_payload_fields()).agg(
        F.count_distinct("message_id").alias("n"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )
    return (
        explode_fields(schema_counts)
        .groupBy("event_type", "parent", "field", "json_type")
        .agg(
            F.sum("n").alias("n_messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("declared", is_declared(kinds))
    )
