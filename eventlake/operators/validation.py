"""Message validation rules, in evaluation order.

Rules are SQL expressions over the columns added by routing: ``PAYLOAD`` (the message extracted
using the structure of the table schemas), ``EVENT_TYPE`` (its type as text), ``TIME`` (the value of
its ``TIME_FIELD``) and ``TIME_TEXT`` (that value, if it is a string). Rules check the extracted
payload first and fall back to the parsed JSON only when that is inconclusive.
"""

from dataclasses import dataclass

from eventlake.functions import json_values as J
from eventlake.schemas import (
    ACTIVITY,
    ACTIVITY_TYPES,
    INVENTORY,
    INVENTORY_REASONS,
    ORDER_STATUSES,
    ORDERS,
    PLATFORMS,
    ROUTES,
    EventKind,
    required_field_names,
)

PAYLOAD = "_sent"
EVENT_TYPE = "_event_type"
TIME = "_time"
TIME_FIELD = "_time_field"
TIME_TEXT = "_time_text"
ENVELOPE = "envelope"

# Dead-letter error messages. Downstream consumers match on this text.
INVALID_UTF8 = "Invalid UTF-8"
MALFORMED_JSON = "Malformed JSON"
NOT_AN_OBJECT = "'%s' object has no attribute 'get'"
NO_EVENT_TYPE = "Missing required field: event_type"
TIME_NOT_STRING = "'%s' object has no attribute 'replace'"
UNKNOWN_EVENT_TYPE = "Unknown event_type: %s"
MISSING_FIELDS = "%s missing required fields: %s"
INVALID_STATUS = "Invalid order status '%s'. Must be one of: %s"
NO_ITEMS = "Order must have at least one item"
ITEM_MISSING_FIELDS = "Order item[%d] missing required fields: %s"
ITEM_IS_SCALAR = "argument of type '%s' is not iterable"
ADDRESS_NOT_AN_OBJECT = "shipping_address must be an object"
INVALID_REASON = "Invalid inventory reason '%s'. Must be one of: %s"
QUANTITY_NOT_NUMERIC = "quantity_change must be numeric, got %s"
INVALID_ACTIVITY = "Invalid activity_type '%s'. Must be one of: %s"
INVALID_PLATFORM = "Invalid platform '%s' in metadata. Must be one of: %s"
CHOICE_IS_NESTED = "unhashable type: '%s'"
TYPE_NAMES = {
    "object": "dict",
    "array": "list",
    "string": "str",
    "number": "float",
    "boolean": "bool",
    "null": "NoneType",
}


@dataclass(frozen=True)
class ValidationRule:
    """A SQL failure condition and the dead-letter error to report when it matches."""

    broken: str
    wording: str
    details: tuple[str, ...] = ()
    error_type: str = "ValueError"

    @property
    def message(self) -> str:
        return f"format_string({', '.join([J.quoted(self.wording), *self.details])})"


def _envelope_rules() -> list[ValidationRule]:
    parse_failed = f"{J.PARSED_COL} IS NULL"
    is_unknown_type = f"({EVENT_TYPE} IN ({J.listed(ROUTES)})) IS NOT TRUE"
    # Detect arrays without inspecting their contents, which may be nested arbitrarily deep.
    root_type = f"if({J.get_path(as_type='array<struct<>>')} IS NULL, {_type_name(J.get_path())}, 'list')"
    time_not_string = f"{TIME} IS NOT NULL AND {TIME_TEXT} IS NULL"
    time_type = _type_name(TIME, "'.'", TIME_FIELD)
    return [
        ValidationRule(
            f"{parse_failed} AND NOT is_valid_utf8({J.DATA_TEXT_SQL})",
            INVALID_UTF8,
            (),
            "UnicodeDecodeError",
        ),
        ValidationRule(parse_failed, MALFORMED_JSON, (), "JSONDecodeError"),
        ValidationRule(
            f"{PAYLOAD} IS NULL", NOT_AN_OBJECT, (root_type,), "AttributeError"
        ),
        ValidationRule(
            f"{is_unknown_type} AND NOT {J.is_truthy(J.get_path('event_type'))}",
            NO_EVENT_TYPE,
        ),
        ValidationRule(
            time_not_string, TIME_NOT_STRING, (time_type,), "AttributeError"
        ),
        ValidationRule(
            is_unknown_type, UNKNOWN_EVENT_TYPE, (_raw_value("event_type"),)
        ),
    ]


def _order_rules() -> list[ValidationRule]:
    address = f"{PAYLOAD}.shipping_address"
    missing_conditions = {
        name: f"({is_null} AND {J.get_path('shipping_address', name)} IS NULL)"
        for name, is_null in _missing_key_conditions(
            address, "shipping_address"
        ).items()
    }
    return [
        _required_fields_rule("Order", ORDERS),
        *_enum_rules("status", ORDER_STATUSES, INVALID_STATUS),
        ValidationRule(
            f"{PAYLOAD}.items IS NULL OR size({PAYLOAD}.items) = 0", NO_ITEMS
        ),
        *_item_rules(),
        ValidationRule(f"{address} IS NULL", ADDRESS_NOT_AN_OBJECT),
        _missing_fields_rule("shipping_address", missing_conditions),
    ]


def _inventory_rules() -> list[ValidationRule]:
    quantity = f"{PAYLOAD}.quantity_change"
    not_numeric = f"{J.json_type(quantity)} NOT IN ('number', 'boolean')"
    quantity_type = J.map_lookup(J.json_type(quantity), TYPE_NAMES)
    return [
        _required_fields_rule("Inventory", INVENTORY),
        *_enum_rules("reason", INVENTORY_REASONS, INVALID_REASON),
        ValidationRule(not_numeric, QUANTITY_NOT_NUMERIC, (quantity_type,)),
    ]


def _activity_rules() -> list[ValidationRule]:
    return [
        _required_fields_rule("Activity", ACTIVITY),
        *_enum_rules("activity_type", ACTIVITY_TYPES, INVALID_ACTIVITY),
        *_enum_rules(
            "metadata.platform", PLATFORMS, INVALID_PLATFORM, may_be_empty=True
        ),
    ]


def _type_name(value: str, *path_exprs: str) -> str:
    """Build SQL for a value's Python type name. ``path_exprs`` are its JSON path segments as SQL."""
    is_integer = J.is_integer(value, J.get_number_literal(*path_exprs))
    return f"if({is_integer}, 'int', {J.map_lookup(J.json_type(value), TYPE_NAMES)})"


def _raw_value(path: str) -> str:
    """Build SQL that formats a value for an error message.

    The value is reparsed from the raw JSON because the variant would sort its keys.
    """
    value = J.get_path(*path.split("."))
    text = J.DATA_TEXT_SQL
    for key in path.split("."):
        text = f"from_json({text}, '{key} string').{key}"
    path_expr = J.quoted(f".{path}")
    type_cases = [
        ("'float'", J.format_float(value)),
        (
            "'int'",
            f"coalesce({text}, {J.get_number_literal(path_expr)}, {J.as_text(value)})",
        ),
    ]
    when_clauses = " ".join(
        f"WHEN {name} THEN {formatted}" for name, formatted in type_cases
    )
    default = f"coalesce({text}, {J.restore_long_string(J.as_text(value))})"
    return f"CASE {_type_name(value, path_expr)} {when_clauses} ELSE {default} END"


def _concat_matching_names(conditions: dict[str, str]) -> str:
    names = [
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    ]
    return f"concat_ws(', ', {', '.join(names)})"


def _missing_key_conditions(struct_expr: str, order_field: str) -> dict[str, str]:
    """Build a missing-key condition per required item or address field. JSON nulls are allowed."""
    names = required_field_names(ORDERS.schema[order_field].dataType)
    return {name: f"{struct_expr}.{name} IS NULL" for name in names}


def _missing_fields_rule(
    subject: str, missing_conditions: dict[str, str]
) -> ValidationRule:
    details = (J.quoted(subject), _concat_matching_names(missing_conditions))
    return ValidationRule(
        " OR ".join(missing_conditions.values()), MISSING_FIELDS, details
    )


def _required_fields_rule(subject: str, kind: EventKind) -> ValidationRule:
    def is_missing(name: str) -> str:
        if J.build_extraction_schema(kind.schema[name].dataType) == "variant":
            return J.is_missing(f"{PAYLOAD}.{name}")
        return f"({PAYLOAD}.{name} IS NULL AND {J.is_missing(J.get_path(name))})"

    names = [name for name in required_field_names(kind.schema) if name != "event_type"]
    return _missing_fields_rule(subject, {name: is_missing(name) for name in names})


def _enum_rules(
    path: str, choices: tuple[str, ...], error_template: str, may_be_empty: bool = False
) -> list[ValidationRule]:
    value = J.get_path(*path.split("."))
    may_be_invalid = f"(string({PAYLOAD}.{path}) IN ({J.listed(choices)})) IS NOT TRUE"
    not_allowed = f"{J.as_text(value)} NOT IN ({J.listed(choices)})"
    is_nested = f"{J.json_type(value)} IN ('array', 'object')"
    should_check = J.is_truthy(value) if may_be_empty else "true"
    details = (_raw_value(path), J.quoted(", ".join(sorted(choices))))
    value_type = J.map_lookup(J.json_type(value), TYPE_NAMES)
    return [
        ValidationRule(
            f"{may_be_invalid} AND {is_nested} AND {should_check}",
            CHOICE_IS_NESTED,
            (value_type,),
            "TypeError",
        ),
        ValidationRule(
            f"{may_be_invalid} AND {not_allowed} AND {should_check}",
            error_template,
            details,
        ),
    ]


def _item_rules() -> list[ValidationRule]:
    is_incomplete = (
        f"item -> {' OR '.join(_missing_key_conditions('item', 'items').values())}"
    )
    any_incomplete = f"exists({PAYLOAD}.items, {is_incomplete})"
    index = (
        f"int(array_position(transform({PAYLOAD}.items, {is_incomplete}), true) - 1)"
    )
    missing_fields = f"transform({PAYLOAD}.items, item -> {_concat_matching_names(_missing_key_conditions('item', 'items'))})"
    item = f"get({J.get_path('items', as_type='array<variant>')}, {index})"
    is_scalar = f"{J.json_type(item)} IN ('number', 'boolean', 'null')"
    item_type = _type_name(item, "'.items['", index, "']'")
    return [
        ValidationRule(
            f"{any_incomplete} AND {is_scalar}",
            ITEM_IS_SCALAR,
            (item_type,),
            "TypeError",
        ),
        ValidationRule(
            any_incomplete,
            ITEM_MISSING_FIELDS,
            (index, f"get({missing_fields}, {index})"),
        ),
    ]


# Envelope rules are evaluated first, followed by the rules for the message's event type.
RULES_BY_STAGE = {
    ENVELOPE: _envelope_rules(),
    ORDERS.route: _order_rules(),
    INVENTORY.route: _inventory_rules(),
    ACTIVITY.route: _activity_rules(),
}
