"""Decode, validate and route raw messages in batch or streaming DataFrames.

``route_messages`` parses each message once, without a shuffle, and stores the result in
underscore-prefixed columns. The ``with_`` functions derive further columns from those, so a job
computes only what it needs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructField,
    StructType,
    TimestampType,
)

from eventlake.functions import json_values as J
from eventlake.functions.times import parse_iso_time
from eventlake.operators.validation import (
    ENVELOPE,
    EVENT_TYPE,
    RULES_BY_STAGE,
    PAYLOAD,
    TIME,
    TIME_FIELD,
    TIME_TEXT,
)
from eventlake.schemas import (
    ERROR_ROUTE,
    KINDS,
    ROUTES,
    TIME_FIELDS,
    EventKind,
    nested_fields,
)
from eventlake.session import configure

FALLBACK = "fallback"
# Timestamp parsed from a valid event's first non-empty time field; null if parsing fails.
READ_TIME = "_read_time"
# One counter per route, in route order, plus one for events that use the fallback timestamp.
COUNTER_NAMES = (
    "num_orders",
    "num_inventory",
    "num_activity",
    "num_errors",
    "num_time_fallbacks",
)

_RULES = [(stage, rule) for stage, rules in RULES_BY_STAGE.items() for rule in rules]


def route_messages(messages: DataFrame) -> DataFrame:
    """Add ``route``: the event type of the message in ``data`` if it is valid, else ``error``.

    Every row gets exactly one route, and message content never causes an exception.
    """
    configure(messages.sparkSession)
    time_field = J.case_when(
        (J.is_truthy(f"{PAYLOAD}.{name}"), f"'{name}'") for name in TIME_FIELDS
    )
    time_value = J.case_when(
        (f"{TIME_FIELD} = '{name}'", f"{PAYLOAD}.{name}") for name in TIME_FIELDS
    )
    event_type = (
        f"coalesce(string({PAYLOAD}.event_type), {J.as_text(J.get_path('event_type'))})"
    )
    validated = (
        J.parse_json(messages)
        .selectExpr(
            "*",
            f"{J.get_path(as_type=J.build_extraction_schema(_known_fields()))} AS {PAYLOAD}",
        )
        .selectExpr(
            "*", f"{event_type} AS {EVENT_TYPE}", f"{time_field} AS {TIME_FIELD}"
        )
        .selectExpr("*", f"{time_value} AS {TIME}")
        .selectExpr("*", f"{J.as_string(TIME)} AS {TIME_TEXT}")
        .selectExpr("*", f"{_first_failed_rule()} AS _rule")
    )
    route = f"if(_rule IS NULL, {EVENT_TYPE}, '{ERROR_ROUTE}') AS route"
    parsed_time = f"if(_rule IS NULL, {parse_iso_time(TIME_TEXT)}, NULL) AS {READ_TIME}"
    return with_pushdown_barrier(validated, "_rule").selectExpr("*", route, parsed_time)


def with_event_time(
    routed: DataFrame, fallback_time: Column | str = "publish_time"
) -> DataFrame:
    """Add each valid event's ``event_time`` and its ``time_source``, the field it was parsed from.

    Only the first non-empty time field is tried. If it can't be parsed, the event time is
    ``fallback_time`` and the source is ``fallback``.
    """
    is_parsed = F.col(READ_TIME).isNotNull()
    return routed.withColumns(
        {
            "event_time": F.when(is_valid(), F.coalesce(READ_TIME, fallback_time)),
            "time_source": F.when(is_parsed, F.col(TIME_FIELD)).when(
                is_valid(), FALLBACK
            ),
        }
    )


def with_errors(routed: DataFrame) -> DataFrame:
    """Add ``error_stage``, ``error_type`` and ``error_message`` for the first failed rule.

    The stage is ``envelope``, or the event type if a type-specific rule failed.
    """
    message_cases = [
        (f"_rule = {index}", rule.message) for index, (_, rule) in enumerate(_RULES)
    ]
    return J.with_number_literals(routed, "_rule IS NOT NULL").selectExpr(
        "*",
        f"get(array({J.listed(stage for stage, _ in _RULES)}), _rule) AS error_stage",
        f"get(array({J.listed(rule.error_type for _, rule in _RULES)}), _rule) AS error_type",
        f"{J.case_when(message_cases)} AS error_message",
    )


def with_pushdown_barrier(df: DataFrame, col_name: str) -> DataFrame:
    """Block predicate pushdown on a column that is expensive to compute.

    Pushing such a filter down would inline the column's whole expression, including JSON parsing.
    Filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(col_name, F.explode(F.array(col_name)))


def may_match_kinds(*kinds: EventKind) -> Column:
    """Return a prefilter to skip parsing raw messages that cannot match any of ``kinds``.

    It has no false negatives: an event type appears either literally or with Unicode escapes.
    """
    substrings = [*(f'"{kind.route}"' for kind in kinds), "\\u00"]
    return F.expr(
        " OR ".join(
            f"contains({J.DATA_TEXT_SQL}, {J.quoted(text)})" for text in substrings
        )
    )


def has_only_unique_known_keys() -> str:
    """Build SQL that is true only if a routed message has no unknown or duplicate keys.

    Assumes no whitespace before colons, so every key ends in a quote and a colon. If the number of
    those sequences equals the number of known fields found, there are no other keys. The extracted
    payload omits string fields with non-string values, so a low count is recomputed using variants.
    """

    def count_present_fields(parent_expr: str, data_type: DataType) -> str:
        if isinstance(data_type, ArrayType):
            per_element = count_present_fields("element", data_type.elementType)
            return f"coalesce(aggregate({parent_expr}, 0, (n, element) -> n + {per_element}), 0)"
        fields = {f"{parent_expr}.{field.name}": field.dataType for field in data_type}
        counts = [f"int({field} IS NOT NULL)" for field in fields]
        counts += [
            count_present_fields(field, dtype)
            for field, dtype in fields.items()
            if nested_fields(dtype)
        ]
        return " + ".join(counts)

    raw_key_count = (
        f"""octet_length(data) - octet_length(replace({J.DATA_TEXT_SQL}, '":', ':'))"""
    )
    schema = _known_fields()
    variant_payload = J.get_path(
        as_type=J.build_extraction_schema(schema, string_as="variant")
    )
    variant_count = f"transform(array({variant_payload}), sent -> {count_present_fields('sent', schema)})[0]"
    return f"({raw_key_count} IN ({count_present_fields(PAYLOAD, schema)}, {variant_count}))"


def is_valid() -> Column:
    return F.col("route") != ERROR_ROUTE


def case_by_kind(build_expr: Callable[[EventKind], str]) -> Column:
    """Build a CASE expression that evaluates ``build_expr(kind)`` for each valid event's kind."""
    return F.expr(
        J.case_when((f"route = '{kind.route}'", build_expr(kind)) for kind in KINDS)
    )


def table_name() -> Column:
    """Return the warehouse table name for each valid event."""
    return case_by_kind(lambda kind: J.quoted(kind.table)).alias("table_name")


def route_counts() -> list[Column]:
    """Return the ingestion counters as aggregates over routed messages with event times."""
    conditions = [f"route = '{route}'" for route in (*ROUTES, ERROR_ROUTE)]
    conditions.append(f"time_source = '{FALLBACK}'")
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for condition, name in zip(conditions, COUNTER_NAMES)
    ]


def _first_failed_rule() -> str:
    def get_checks(stage: str) -> list[tuple[str, int]]:
        return [
            (rule.broken, i)
            for i, (rule_stage, rule) in enumerate(_RULES)
            if rule_stage == stage
        ]

    type_cases = [
        (f"{EVENT_TYPE} = '{route}'", J.case_when(get_checks(route)))
        for route in ROUTES
    ]
    return J.case_when([*get_checks(ENVELOPE), *type_cases])


def _known_fields() -> StructType:
    fields = {name: StructField(name, TimestampType()) for name in TIME_FIELDS}
    fields |= {field.name: field for kind in KINDS for field in kind.schema}
    return StructType(list(fields.values()))
