"""Tests for validation, routing and event-time extraction. Invalid messages are synthetic."""

import json

import pytest

from eventlake.operators.routing import (
    may_match_kinds,
    route_messages,
    with_errors,
    with_event_time,
)
from eventlake.schemas import (
    ACTIVITY_TYPES,
    INVENTORY_REASONS,
    ORDER_STATUSES,
    ORDERS,
    PLATFORMS,
)
from tests.support import (
    ABSENT,
    PUBLISH_TIME,
    action,
    make_address,
    make_bus_messages,
    create_df,
    make_item,
    movement,
    order,
    utc,
    values,
)

ORDER_JSON = json.dumps(order())
INVALID_STATUS_ERROR = "Must be one of: delivered, pending, processing, shipped"
ITEM_FIELDS = "product_id, product_name, quantity, price"

VALID_MESSAGES = {
    **{status: order(status=status) for status in ORDER_STATUSES},
    **{reason: movement(reason=reason) for reason in INVENTORY_REASONS},
    **{activity: action(activity_type=activity) for activity in ACTIVITY_TYPES},
    **{platform: action(metadata={"platform": platform}) for platform in PLATFORMS},
    **{
        f"platform {v!r}": action(metadata={"platform": v})
        for v in (None, "", 0, False, [], {})
    },
    "empty id": order(order_id=""),
    "null inside an item": order(items=[make_item(price=None)]),
    "null inside the address": order(shipping_address=make_address(city=None)),
    "word for a total": order(total_amount="nine"),
    "boolean quantity": movement(quantity_change=True),
    "fractional quantity": movement(quantity_change=1.5),
    "zero for a time": movement(timestamp=0),
    "no metadata": action(metadata=ABSENT),
    "metadata that is no object": action(metadata=["platform"]),
    "platform of another event type": order(metadata={"platform": "fridge"}),
    "unknown fields": action(Status="x", trace={"hops": [1, 2]}),
    "a megabyte of text": action(user_agent="é" * 500_000),
}

MALFORMED_MESSAGES = {
    "nothing": b"",
    "blank": " \r",
    "cut": ORDER_JSON[:-1],
    "trailing text": ORDER_JSON + " x",
    "trailing bracket": ORDER_JSON + "]",
    "trailing value": ORDER_JSON + ",1",
    "two objects": ORDER_JSON + ORDER_JSON,
    "byte-order mark": "\ufeff" + ORDER_JSON,
    "single quotes": ORDER_JSON.replace('"', "'"),
    "not a number": ORDER_JSON.replace("9.0", "NaN"),
    "leading zero": ORDER_JSON.replace("9.0", "09"),
    "raw line feed in a string": ORDER_JSON.replace("Mug", "M\nug"),
    "endless nesting": "[" * 100_000,
}

INVALID_MESSAGE_CASES = [
    (b'{"a": "\xff"}', "UnicodeDecodeError", "Invalid UTF-8"),
    (b'"\xed\xa0\x80"', "UnicodeDecodeError", "Invalid UTF-8"),
    *[
        (text, "AttributeError", f"'{type_name}' object has no attribute 'get'")
        for text, type_name in [
            ("[]", "list"),
            ('"a"', "str"),
            ("7", "int"),
            ("9" * 25, "int"),
        ]
        + [("1.0", "float"), ("1e2", "float"), ("true", "bool"), ("null", "NoneType")]
        + [("[" * 900 + "]" * 900, "list")]
    ],
    *[
        (
            order(event_type=empty_value),
            "ValueError",
            "Missing required field: event_type",
        )
        for empty_value in (ABSENT, None, "", 0, 0.0, False, [], {})
    ],
    (action(timestamp=17), "AttributeError", "'int' object has no attribute 'replace'"),
    (
        order(event_type="refund", order_date="", event_time={"s": 1}),
        "AttributeError",
        "'dict' object has no attribute 'replace'",
    ),
    *[
        (order(event_type=value), "ValueError", f"Unknown event_type: {formatted}")
        for value, formatted in [
            ("Order", "Order"),
            ("0", "0"),
            (True, "true"),
            (2.0, "2.0"),
        ]
        + [
            (12345678.5, "12345678.5"),
            (1e30, "1e+30"),
            ({"b": [1], "a": 2}, '{"b":[1],"a":2}'),
        ]
    ],
    (
        order(order_id=ABSENT, items=None, status="lost"),
        "ValueError",
        "Order missing required fields: order_id, items",
    ),
    (
        order(status="", items=[]),
        "ValueError",
        f"Invalid order status ''. {INVALID_STATUS_ERROR}",
    ),
    (
        ORDER_JSON[:-1] + ', "status": 3}',
        "ValueError",
        f"Invalid order status '3'. {INVALID_STATUS_ERROR}",
    ),
    (order(status=[]), "TypeError", "unhashable type: 'list'"),
    (
        order(items=[], shipping_address=1),
        "ValueError",
        "Order must have at least one item",
    ),
    (order(items=make_item()), "ValueError", "Order must have at least one item"),
    (
        order(items=[make_item(), make_item(price=ABSENT, product_id=ABSENT), 5]),
        "ValueError",
        "Order item[1] missing required fields: product_id, price",
    ),
    (
        order(items=[ITEM_FIELDS]),
        "ValueError",
        f"Order item[0] missing required fields: {ITEM_FIELDS}",
    ),
    (
        order(items=[make_item(), None, {}]),
        "TypeError",
        "argument of type 'NoneType' is not iterable",
    ),
    (
        order(shipping_address="Mill Lane"),
        "ValueError",
        "shipping_address must be an object",
    ),
    (
        order(shipping_address={"city": None}),
        "ValueError",
        "shipping_address missing required fields: street, country",
    ),
    (
        movement(timestamp=None),
        "ValueError",
        "Inventory missing required fields: timestamp",
    ),
    (
        movement(reason="Sale", quantity_change="x"),
        "ValueError",
        "Invalid inventory reason 'Sale'. Must be one of: damage, restock, return, sale",
    ),
    (
        movement(quantity_change="12"),
        "ValueError",
        "quantity_change must be numeric, got str",
    ),
    (
        movement(quantity_change=[]),
        "ValueError",
        "quantity_change must be numeric, got list",
    ),
    (action(user_id=ABSENT), "ValueError", "Activity missing required fields: user_id"),
    (
        action(activity_type=False, metadata={"platform": "tv"}),
        "ValueError",
        "Invalid activity_type 'false'. "
        "Must be one of: add_to_cart, login, logout, remove_from_cart, view_product",
    ),
    (
        action(metadata={"platform": "false"}),
        "ValueError",
        "Invalid platform 'false' in metadata. Must be one of: mobile, tablet, web",
    ),
    (action(metadata={"platform": {"os": 1}}), "TypeError", "unhashable type: 'dict'"),
]

VALID_TIMESTAMPS = {
    "2026-04-01": "2026-04-01 00:00",
    "2026-04-01 10:30": "2026-04-01 10:30",
    "2026-04-01T10:30Z": "2026-04-01 10:30",
    "2026-04-01T00:30+05:30": "2026-03-31 19:00",
    "2026-04-01T10:30:15-18:00": "2026-04-02 04:30:15",
    "2024-02-29T10:30:15.9999999999Z": "2024-02-29 10:30:15.999999",
    "1969-12-31T23:59:59.5": "1969-12-31 23:59:59.500",
}
INVALID_TIMESTAMPS = [
    *(
        "now",
        "2026",
        "2026-04",
        "10:30",
        "20260401",
        "2026-02-29",
        "2026-4-1",
        "0000-01-01",
    ),
    *(
        " 2026-04-01",
        "2026-04-01\n",
        "2026-04-01Z",
        "2026-04-01T10",
        "2026-04-01t10:30",
    ),
    *(
        "2026-04-01T24:00",
        "2026-04-01T10:30:60",
        "2026-04-01T10:30:00.",
        "2026-04-01T10:30+0100",
    ),
    *("2026-04-01T10:30+18:01", "2026-04-01T10:30:00 CEST", "٢٠٢٦-04-01"),
]


def run_routing(spark, messages):
    messages_df = create_df(spark, "bus_messages", make_bus_messages(messages))
    routed_df = with_errors(with_event_time(route_messages(messages_df))).orderBy(
        "message_id"
    )
    columns = ("route", "error_type", "error_message", "event_time", "time_source")
    results = routed_df.select(*columns).toArrow().to_pylist()
    assert len(results) == len(messages)
    return results


def test_valid_messages_are_routed_by_event_type(spark):
    routes = [row["route"] for row in run_routing(spark, VALID_MESSAGES.values())]
    assert dict(zip(VALID_MESSAGES, routes)) == {
        name: message["event_type"] for name, message in VALID_MESSAGES.items()
    }


def test_malformed_json_is_rejected(spark):
    errors = [
        (row["route"], row["error_type"])
        for row in run_routing(spark, MALFORMED_MESSAGES.values())
    ]
    assert dict(zip(MALFORMED_MESSAGES, errors)) == dict.fromkeys(
        MALFORMED_MESSAGES, ("error", "JSONDecodeError")
    )


@pytest.fixture(scope="module")
def verdicts(spark):
    return run_routing(spark, [message for message, _, _ in INVALID_MESSAGE_CASES])


@pytest.mark.parametrize(
    "case",
    range(len(INVALID_MESSAGE_CASES)),
    ids=[reason for _, _, reason in INVALID_MESSAGE_CASES],
)
def test_first_validation_error_is_reported(verdicts, case):
    _, error_type, error_message = INVALID_MESSAGE_CASES[case]
    assert list(verdicts[case].values()) == [
        "error",
        error_type,
        error_message,
        None,
        None,
    ]


def test_iso_timestamps_are_parsed_as_utc_instants(spark):
    rows = run_routing(spark, [action(timestamp=text) for text in VALID_TIMESTAMPS])
    assert [row["event_time"] for row in rows] == [
        utc(time) for time in VALID_TIMESTAMPS.values()
    ]
    assert {row["time_source"] for row in rows} == {"timestamp"}


def test_invalid_timestamps_fall_back_to_publish_time(spark):
    rows = run_routing(spark, [action(timestamp=text) for text in INVALID_TIMESTAMPS])
    actual = [(row["route"], row["event_time"], row["time_source"]) for row in rows]
    expected = ("user_activity", PUBLISH_TIME, "fallback")
    assert dict(zip(INVALID_TIMESTAMPS, actual)) == dict.fromkeys(
        INVALID_TIMESTAMPS, expected
    )


def test_only_first_non_empty_time_field_is_parsed(spark):
    messages = [
        order(timestamp="2026-01-01"),
        order(timestamp=""),
        order(timestamp="soon"),
        action(timestamp=0, event_time="2026-01-02"),
        action(timestamp=""),
    ]
    time_sources = [row["time_source"] for row in run_routing(spark, messages)]
    assert time_sources == [
        "timestamp",
        "order_date",
        "fallback",
        "event_time",
        "fallback",
    ]


def test_prefilter_keeps_literal_and_unicode_escaped_event_types(spark):
    messages = [
        ORDER_JSON,
        ORDER_JSON.replace('"order"', '"\\u006frder"'),
        movement(),
        b"\xff",
    ]
    filtered_df = create_df(spark, "bus_messages", make_bus_messages(messages)).filter(
        may_match_kinds(ORDERS)
    )
    assert values(route_messages(filtered_df), "message_id", "route") == [
        (0, "order"),
        (1, "order"),
    ]
