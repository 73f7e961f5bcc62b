"""Tests for schema conformance and type coercion of valid events."""

import json

from eventlake.operators.conformance import conform, to_table_rows
from eventlake.schemas import ACTIVITY, INVENTORY, ORDERS
from tests.support import (
    ABSENT,
    action,
    make_address,
    make_bus_messages,
    create_df,
    make_item,
    movement,
    order,
    values,
)

NONCONFORMING_CASES = [
    (order(order_id=17, total_amount="x"), "order_id"),
    (order(customer_id=["u1"]), "customer_id"),
    (order(order_date="soon", timestamp="2026-04-01"), "order_date"),
    *[
        (order(total_amount=bad), "total_amount")
        for bad in (True, "", " 1", "1e3", "NaN", "1,5")
    ],
    *[
        (order(items=[make_item(), make_item(quantity=bad)]), "items")
        for bad in (None, 1.5, "1.5", 2**63)
    ],
    (order(items=[make_item(product_name=None)]), "items"),
    (order(shipping_address=make_address(country=46)), "shipping_address"),
    *[
        (movement(quantity_change=bad), "quantity_change")
        for bad in (True, 0.5, 1e19, 2.0**63)
    ],
    (movement(timestamp=""), "timestamp"),
    (action(ip_address=1, user_agent=2), "ip_address"),
    (action(user_agent=False, timestamp="soon"), "user_agent"),
    *[
        (action(metadata=bad), "metadata")
        for bad in ("", [], {"session_id": 1}, {"platform": 0})
    ],
]


def conform_messages(spark, messages):
    return conform(create_df(spark, "bus_messages", make_bus_messages(messages)))


def stored(spark, kind, messages):
    return to_table_rows(conform_messages(spark, messages), kind).toArrow().to_pylist()


def test_reports_first_nonconforming_field(spark):
    events = conform_messages(spark, [message for message, _ in NONCONFORMING_CASES])
    expected = [
        (n, message["event_type"], field)
        for n, (message, field) in enumerate(NONCONFORMING_CASES)
    ]
    assert values(events, "message_id", "route", "bad_field") == expected


def test_integers_in_any_notation_conform_without_precision_loss(spark):
    literals = ["3.0", "3e2", "-0", str(2**63 - 1), f"{-(2**63)}.0"]
    messages = [
        json.dumps(movement(quantity_change="?")).replace('"?"', n) for n in literals
    ]
    rows = stored(spark, INVENTORY, messages)
    assert [row["quantity_change"] for row in rows] == [3, 300, 0, 2**63 - 1, -(2**63)]


def test_casts_quoted_decimals_and_preserves_strings(spark):
    message = order(
        order_id=" 17 ",
        total_amount="-12.50",
        items=[make_item(quantity="3.00", size="XL")],
    )
    (row,) = stored(spark, ORDERS, [message])
    assert (row["order_id"], row["total_amount"]) == (" 17 ", -12.5)
    assert (row["items"], row["shipping_address"]) == (
        [make_item(quantity=3)],
        make_address(),
    )


def test_distinguishes_missing_from_empty_metadata(spark):
    rows = stored(
        spark, ACTIVITY, [action(metadata=metadata) for metadata in (ABSENT, None, {})]
    )
    assert [row["metadata"] for row in rows] == [
        None,
        None,
        {"session_id": None, "platform": None},
    ]
