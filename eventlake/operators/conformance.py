"""Cast valid events to their table schemas and report the first nonconforming field.

Validation checks required fields and enums, but few types, so a valid event can still have a string
in a numeric field. Both the cast and the conformance check are driven by the table schema.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from eventlake.functions import json_values as J
from eventlake.functions.times import parse_iso_time
from eventlake.operators.routing import (
    READ_TIME,
    with_pushdown_barrier,
    is_valid,
    may_match_kinds,
    case_by_kind,
    route_messages,
)
from eventlake.operators.validation import PAYLOAD, TIME_FIELD
from eventlake.schemas import (
    INGESTION_TIME,
    KINDS,
    TIME_FIELDS,
    EventKind,
    is_lenient,
    nested_fields,
)

_SCALAR_READERS = {
    "string": lambda value: J.restore_long_string(J.as_string(value)),
    "double": J.as_double,
    "boolean": J.as_boolean,
    "timestamp": lambda value: parse_iso_time(J.as_text(value)),
}


def conform(messages: DataFrame, kinds: Sequence[EventKind] = KINDS) -> DataFrame:
    """Route raw messages and cast the valid ones to their table schemas.

    Adds ``route``, one struct column per kind (named after its route) holding the event as a table
    row, and ``bad_field``, the first nonconforming field of a valid event. Pass ``kinds`` to supply
    evolved schemas for tables with added columns.
    """
    events = route_messages(messages)
    row_exprs = []
    precision_checks = []
    for kind in kinds:
        payload_col = PAYLOAD
        if kind not in KINDS:
            payload_col = f"{PAYLOAD}_{kind.route}"
            events = events.selectExpr(
                "*",
                _when_route(
                    kind,
                    J.get_path(as_type=J.build_extraction_schema(kind.schema)),
                    payload_col,
                ),
            )
        row_exprs.append(
            _when_route(kind, cast_sql(payload_col, kind.schema), kind.route)
        )
        precision_checks.append(
            (f"route = '{kind.route}'", _has_double_for_long(payload_col, kind.schema))
        )
    events = J.with_number_literals(events, J.case_when(precision_checks))
    bad_field = J.case_when(
        (f"route = '{kind.route}'", _first_nonconforming_field(kind)) for kind in kinds
    )
    events = events.selectExpr("*", *row_exprs).selectExpr(
        "*", f"{bad_field} AS bad_field"
    )
    return with_pushdown_barrier(events, "bad_field")


def conform_valid_events(messages: DataFrame, kinds: Sequence[EventKind]) -> DataFrame:
    """Apply ``conform`` and keep only the valid events of ``kinds``."""
    routes = [kind.route for kind in kinds]
    return conform(messages.filter(may_match_kinds(*kinds)), kinds).filter(
        F.col("route").isin(routes)
    )


def conform_lines(lines: DataFrame, kinds: Sequence[EventKind] = KINDS) -> DataFrame:
    """Apply ``conform`` to text file rows with a ``file_name`` and one message per ``line``."""
    return conform(lines.selectExpr("file_name", "binary(line) AS data"), kinds)


def is_storable() -> Column:
    """Return a predicate for valid events that conform to their table schema."""
    return is_valid() & F.col("bad_field").isNull()


def is_nonconforming() -> Column:
    """Return a predicate for valid events that do not conform to their table schema."""
    return F.col("bad_field").isNotNull()


def to_table_rows(events: DataFrame, kind: EventKind) -> DataFrame:
    """Return the conforming events of one kind as table rows.

    Uses the ``ingestion_timestamp`` column of ``events`` if present. Otherwise, such as when events
    are read back from the lake, rows keep the ingestion timestamp from their payload.
    """
    has_ingestion_time = INGESTION_TIME in events.columns
    columns = [
        (
            name
            if has_ingestion_time and name == INGESTION_TIME
            else f"`{kind.route}`.`{name}`"
        )
        for name in kind.schema.names
    ]
    return events.filter(f"route = '{kind.route}' AND bad_field IS NULL").selectExpr(
        *columns
    )


def identity_columns() -> list[Column]:
    """Return the deduplication key columns of storable events, named the same for all kinds."""
    return [
        case_by_kind(lambda kind: f"`{kind.route}`.{kind.id_field}").alias("event_id"),
        case_by_kind(lambda kind: f"`{kind.route}`.{kind.detail_field}").alias(
            "detail"
        ),
        case_by_kind(lambda kind: f"`{kind.route}`.{kind.time_field}").alias(
            "event_time"
        ),
    ]


def cast_sql(
    source_expr: str, data_type: DataType, *path_exprs: str, lenient: bool = False
) -> str:
    """Build SQL that casts an extracted value to ``data_type``. Incompatible values become null.

    ``path_exprs`` are SQL expressions for the segments of the value's JSON path. With ``lenient``,
    a string field accepts values of any type, serialised as JSON.
    """

    def cast_field(field: StructField) -> str:
        value = f"{source_expr}.`{field.name}`"
        segment = J.quoted(f".{field.name}")
        converted = cast_sql(
            value, field.dataType, *path_exprs, segment, lenient=is_lenient(field)
        )
        if (
            not path_exprs
            and field.name in TIME_FIELDS
            and field.dataType.typeName() == "timestamp"
        ):
            return f"if({TIME_FIELD} = '{field.name}', {READ_TIME}, {converted})"
        return converted

    if isinstance(data_type, ArrayType):
        element = cast_sql(
            "element", data_type.elementType, *path_exprs, "'['", "n", "']'"
        )
        return f"transform({source_expr}, (element, n) -> {element})"
    if isinstance(data_type, StructType):
        fields = [f"'{field.name}', {cast_field(field)}" for field in data_type]
        return f"if({source_expr} IS NULL, NULL, named_struct({', '.join(fields)}))"
    if isinstance(data_type, LongType):
        return J.as_long(source_expr, J.get_number_literal(*path_exprs))
    if lenient and isinstance(data_type, StringType):
        return J.null_if_truncated(J.restore_long_string(J.as_text(source_expr)))
    return _SCALAR_READERS[data_type.simpleString()](source_expr)


def _has_double_for_long(source_expr: str, data_type: DataType) -> str:
    """Build SQL that checks whether an extracted value has a double where a long is expected."""
    if isinstance(data_type, LongType):
        return f"schema_of_variant({source_expr}) = 'DOUBLE'"
    if isinstance(data_type, ArrayType):
        return f"exists({source_expr}, item -> {_has_double_for_long('item', data_type.elementType)})"
    checks = [
        _has_double_for_long(f"{source_expr}.`{f.name}`", f.dataType)
        for f in nested_fields(data_type)
    ]
    checks = [(check, "true") for check in checks if check != "false"]
    return J.case_when(checks) if checks else "false"


def _when_route(kind: EventKind, value: str, alias: str) -> str:
    return f"if(route = '{kind.route}', {value}, NULL) AS `{alias}`"


def _first_nonconforming_field(kind: EventKind) -> str:
    return J.case_when(
        (
            f"NOT {_is_lossless_cast(f'`{kind.route}`.{field.name}', field, (field.name,))}",
            f"'{field.name}'",
        )
        for field in kind.schema
        if not is_lenient(field)
    )


def _is_lossless_cast(value: str, field: StructField, path: tuple[str, ...]) -> str:
    """Build SQL that checks whether the cast ``value`` preserves the message's data at ``path``."""

    def is_complete(expr: str) -> str:
        child_checks = [
            _is_lossless_cast(f"{expr}.{child.name}", child, (*path, child.name))
            for child in nested_fields(field.dataType)
            if not is_lenient(child)
        ]
        return " AND ".join([f"{expr} IS NOT NULL", *child_checks])

    if isinstance(field.dataType, ArrayType):
        conforms = f"{value} IS NOT NULL AND forall({value}, element -> {is_complete('element')})"
    else:
        conforms = is_complete(value)
    return (
        f"({conforms} OR {J.is_missing(J.get_path(*path))})"
        if field.nullable
        else f"({conforms})"
    )
