"""Pathological JSON messages must not fail a job. All messages are synthetic test data."""

import json
from decimal import Decimal

import pytest

from eventlake.functions.json_limits import MAX_DEPTH
from eventlake.operators.conformance import conform
from eventlake.operators.routing import route_messages, with_errors
from eventlake.plans import monitoring
from tests.support import (
    PUBLISH_TIME,
    action,
    make_bus_messages,
    create_df,
    make_item,
    movement,
    order,
    values,
    write_data_folder,
)


def make_nested_json(depth):
    return '{"a":' * depth + "1" + "}" * depth


def fill_placeholder(template, value):
    return json.dumps(template).replace('"?"', value)


def parse_json_with_decimals(text):
    """Parse JSON, reading all numbers as ``Decimal``."""
    return json.loads(
        text, parse_float=Decimal, parse_int=Decimal, parse_constant=pytest.fail
    )


def collect_outcomes(spark, transform, messages, column):
    df = transform(create_df(spark, "bus_messages", make_bus_messages(messages)))
    return [outcome for _, outcome in values(df, "message_id", column)]


OVER_PARSER_LIMIT_VALUES = [
    make_nested_json(MAX_DEPTH),
    make_nested_json(995),
    "[" * 995 + "]" * 995,
    make_nested_json(5000),
    "[" + " " * 60_000 + make_nested_json(300) + "]",
    "1" * 1001,
    "-0." + "0" * 1500 + "1e+1501",
    json.dumps({"k" * 60_000: "é\n"}, indent=1),
]
EXTREME_VALUES = [
    "1e999",
    "-1e-999",
    "0." + "0" * 37 + "1",
    "1" + "0" * 37,
    "9" * 60,
    "0." + "123456789" * 9,
    r'"\ud800"',
    r'{"\ud800": 1, "\ud801": 2, "?": 3}',
    r'{"": {"\u0000": "\u0000"}, "$[0]": "%s"}',
    "[" * (MAX_DEPTH - 1) + "]" * (MAX_DEPTH - 1),
    make_nested_json(MAX_DEPTH - 1),
    f"[{make_nested_json(MAX_DEPTH - 2)}, {make_nested_json(MAX_DEPTH - 3)}]",
    json.dumps([[{}]] * 1000),
    json.dumps({f"{letter}{n}": n for n in range(2000) for letter in "aé😀￮"}),
]
MESSAGE_TEMPLATES = [
    action(extra="?"),
    action(user_id="?"),
    action(timestamp="?"),
    action(metadata={"platform": "?"}),
    action(metadata={"platform": "Web", "extra": "?"}),
    order(event_type="?"),
    order(total_amount="?"),
    order(items=["?"]),
    order(items=[make_item(quantity="?")]),
    movement(quantity_change="?"),
    ["?"],
]
MESSAGES = [
    fill_placeholder(template, value)
    for template in MESSAGE_TEMPLATES
    for value in EXTREME_VALUES + OVER_PARSER_LIMIT_VALUES
]


@pytest.fixture(scope="module")
def hostile(tmp_path_factory):
    dlq_messages = [
        {"letter_id": n, "raw_data": text, "timestamp": PUBLISH_TIME}
        for n, text in enumerate(MESSAGES)
    ]
    data_dir = tmp_path_factory.mktemp("hostile")
    return write_data_folder(
        data_dir, bus_messages=make_bus_messages(MESSAGES), dead_letters=dlq_messages
    )


def test_schema_drift_handles_pathological_messages(spark, hostile):
    assert monitoring.schema_drift(spark, hostile).filter("field = 'extra'").count() > 0


def test_deeply_nested_json_validation_matches_standard_parser(spark):
    fragments = [
        '{"a": [1, "]}\\"", {}], "b": null}',
        "[]",
        '""',
        "[1,]",
        "[1 2]",
        "1[2]",
        "[1}",
        "[[",
    ]
    fragments += [
        '{"a" 1}',
        "{[]: 1}",
        "['a']",
        "[01]",
        '["\t"]',
        "[]]",
        "[],[]",
        '["a]',
        "[NaN]",
    ]
    nested = [
        make_nested_json(depth).replace("1", fragment)
        for fragment in fragments
        for depth in (254, 255, 256, 1500)
    ]
    messages = [
        fill_placeholder(action(extra="?"), value)
        for value in [*nested, "0" + "1" * 1001]
    ]
    messages += [messages[3] + suffix for suffix in (" \n", ",1", "]", "{}")] + [
        f"[{messages[3]}]"
    ]

    def get_expected_error_type(text):
        try:
            value = json.loads(text, parse_constant=int)
        except ValueError:
            return "JSONDecodeError"
        return None if isinstance(value, dict) else "AttributeError"

    actual = collect_outcomes(
        spark, lambda df: with_errors(route_messages(df)), messages, "error_type"
    )
    assert actual == list(map(get_expected_error_type, messages))


def test_integers_are_parsed_exactly_from_literals(spark):
    literals = [
        "9007199254740993e0",
        "1e-400",
        "0e999999999999",
        "-0.0e1",
        "1.50E+1",
        "15e-1",
    ]
    literals += [
        "-9.223372036854775808e18",
        "9.223372036854775808e18",
        "1e400",
        "120000e-3",
    ]
    literals += [
        "3." + "0" * 50,
        "3." + "0" * 50 + "1",
        "0." + "0" * 1200 + "7e1202",
        "1" * 40,
    ]

    def parse_int64(text):
        number = Decimal(text)
        is_int64 = -(2**63) <= number < 2**63 and number == number.to_integral_value()
        return int(number) if is_int64 else None

    expected = list(map(parse_int64, literals))
    movements = [
        fill_placeholder(movement(quantity_change="?"), text) for text in literals
    ]
    orders = [
        fill_placeholder(order(items=[make_item(), make_item(quantity="?")]), text)
        for text in literals
    ]
    assert (
        collect_outcomes(spark, conform, movements, "inventory.quantity_change")
        == expected
    )
    assert collect_outcomes(spark, conform, orders, "order.items.quantity") == [
        [2, n] for n in expected
    ]


@pytest.mark.parametrize(
    "place", ["?", action(timestamp="?"), order(items=[make_item(), "?"])]
)
def test_infers_int_or_float_from_literal_syntax(spark, place):
    type_names = {
        "1" * 40: "int",
        "1" + "0" * 19: "int",
        "1" + "0" * 19 + ".0": "float",
        "1e3": "float",
    }
    type_names |= {
        "7" * 1200: "int",
        "7" * 1200 + ".5": "float",
        "2.0": "float",
        "2": "int",
    }
    messages = [fill_placeholder(place, text) for text in type_names]
    errors = collect_outcomes(
        spark, lambda df: with_errors(conform(df)), messages, "error_message"
    )
    assert [message.split("'")[1] for message in errors] == list(type_names.values())
