"""A small shop dataset dense in edge cases: ties, nulls, duplicates, hot keys and boundary times.

All data is synthetic, including the corrupted messages.
"""

import json
import random
from datetime import timedelta

from eventlake.schemas import ACTIVITY_TYPES, INVENTORY_REASONS, ORDER_STATUSES
from tests.support import ABSENT, action, make_address, make_item, movement, order, utc

USERS = ["kiosk"] * 8 + ["", " u1", "U1", "é", "😀", "￮"] + [f"u{n}" for n in range(10)]
PRODUCTS = ["hit"] * 6 + ["", "P1", "😀", "￮"] + [f"p{n}" for n in range(14)]

# Start and end timestamps of the queries' time ranges, plus a few distant outliers.
TIME_BOUNDARIES = [
    utc(text)
    for text in (
        *(
            "1969-12-31 23:59",
            "2026-02-14 00:00",
            "2026-03-01 18:00",
            "2026-03-02 18:00",
        ),
        *(
            "2026-03-10 06:00",
            "2026-03-17 06:00",
            "2026-03-21 18:00",
            "2026-03-24 18:00",
        ),
        *(
            "2026-03-25 00:00",
            "2026-03-25 18:00",
            "2026-03-30 00:00",
            "2026-03-31 18:00",
        ),
        "2031-01-01 00:00",
    )
]
FEED_BOUNDARIES = [
    utc("2026-03-31 18:00"),
    utc("2026-04-01 06:30"),
    utc("2026-04-01 18:00"),
]
FAULT_BOUNDARIES = [
    utc("2026-03-27 09:30"),
    utc("2026-03-28 02:00"),
    utc("2026-03-24 06:30"),
]
# Accounts last seen before, or exactly at, the dormancy cutoff.
DORMANT_USERS = {
    **dict.fromkeys(
        ["gone", "gone2", "Gone ", "göne", "it's", "web"], utc("2026-02-28 23:59:59")
    ),
    "only just": utc("2026-03-01 00:00"),
}

EDGE_CASE_TIMESTAMPS = [
    *("2026-04-01", "2026-04-01 10:30", "2026-04-01T10:30Z", "2026-04-01T10:30-18:00"),
    *(
        "2026-04-01T10:30:00.1234567891+05:30",
        "1969-12-31T23:59:59.5Z",
        "1500-03-01T00:00:00Z",
    ),
    *(
        "0001-01-01T00:00+18:00",
        "9999-12-31T23:59:59-18:00",
        "2026-02-30",
        "2026-04-01Z",
        "now",
    ),
    *(
        "2026-04-01T24:00",
        "2026-04-01T10:30+18:01",
        "2026-04-01T10",
        "2026-04-01\n",
        "2026",
    ),
]
EDGE_CASE_VALUES = [
    *(
        ABSENT,
        ABSENT,
        None,
        None,
        True,
        False,
        0,
        0.0,
        7,
        -1.5,
        3.0,
        1e30,
        2**63,
        -(2**63),
    ),
    *(
        1774829411,
        "",
        " ",
        "0",
        "false",
        "12",
        "-12.50",
        "3.00",
        "1e3",
        "five",
        "it's 5%s",
    ),
    *(
        "Pending",
        " SALE ",
        "LOGIN",
        "Web",
        "Order",
        "order",
        "inventory",
        "tablet",
        'ü\n"\\\x00',
    ),
    *(
        [],
        {},
        [1.5, "é"],
        {"b": 1, "a": None},
        [None],
        [[]],
        ["product_id"],
        [make_item(), 3],
    ),
]


def generate_edge_case_tables(seed):
    """Generate rows for all seven tables of a data folder."""
    generator = _ShopDataGenerator(random.Random(seed))
    event_tables = {
        "order_events": generator.stored(generator.order, 400),
        "inventory_logs": generator.stored(generator.movement, 500),
        "user_activity": generator.stored(generator.action, 900),
    }
    stored_events = [row for rows in event_tables.values() for row in rows]
    tables = event_tables | {
        "bus_messages": generator.feed(stored_events, 2500),
        "dead_letters": generator.dead_letters(stored_events, 900),
        "archive_lines": generator.files(ARCHIVE_FILES, stored_events),
        "lake_lines": generator.files(LAKE_FILES, stored_events),
    }
    for table, rows in generator.of_leavers().items():
        tables[table] = tables[table] + rows
    return tables


ARCHIVE_FILES = [
    *(
        "data/a.json",
        "data/.json",
        "data/_b.json",
        "data/c d+%41:ü.json",
        "data/[x]*.json",
    ),
    *(
        "data/a.JSON",
        "data/a.json.tmp",
        "data/old/a.json",
        "data/folder.json/inside.json",
    ),
    *("../data/a.json", "/data/a.json", "data//a.json", "more/data/a.json"),
]
LAKE_FILES = [
    *(
        f"output/{route}/data-202603{day}T{minute}-{shard}.jsonl"
        for route in ("order", "user_activity")
        for day in (30, 31)
        for minute, shard in (("0000", "000"), ("2359", ""), ("2359", "a b:%"))
    ),
    *(
        "output/inventory/data-19691231T2359-0.jsonl",
        "output/order/data-20260230T0000-0.jsonl",
    ),
    *(
        "output/order/data-20260330T2400-0.jsonl",
        "output/order/data-20260330T0000-a/b.jsonl",
    ),
    *(
        "output/error/data-20260330T0000-0.jsonl",
        "output/order/data-20260330T0000-0.jsonl.tmp",
    ),
]
DEPARTED_SHARD_FILES = [
    *(
        f"output/order/data-20260326T{minute}-s30-0.jsonl"
        for minute in ("1016", "1017")
    ),
    *(
        f"output/inventory/data-20260331T{minute}-0.jsonl"
        for minute in ("1259", "1300")
    ),
    *("_loads/a.json", "output/.a.crc", "output/a%v1.jsonl", "top"),
]


class _ShopDataGenerator:
    def __init__(self, rng):
        self.dice, self.pick = rng, rng.choice

    def near(self, boundaries):
        minutes = self.pick([0, 0, 0, -1, 1, 5, 29, 30, 31, 60, 61, 90, -60, 150])
        return self.pick(boundaries) + timedelta(
            minutes=minutes, microseconds=self.pick([0, 0, -1, 1])
        )

    def maybe(self, value):
        return None if self.dice.random() < 0.06 else value

    def with_copies(self, rows):
        return self.dice.sample(rows + rows[:40] + rows[:1] * 60, len(rows) + 100)

    def stored(self, make_row, count):
        """Generate table rows, including duplicates with different ingestion timestamps."""
        rows = [make_row() for _ in range(count)]
        ingested_rows = [
            row | {"ingestion_timestamp": self.maybe(self.near(TIME_BOUNDARIES))}
            for row in rows + rows[:50]
        ]
        return self.with_copies(ingested_rows)

    def of_leavers(self):
        """Generate dormant users' rows, lines and dead letters, loaded around a faulty release."""
        orders, actions = [], []
        for user_id, last_seen in [*DORMANT_USERS.items()] * 4:
            ingestion = {"ingestion_timestamp": self.near(FAULT_BOUNDARIES)}
            orders.append(
                self.order()
                | ingestion
                | {"customer_id": user_id, "order_date": last_seen}
            )
            actions.append(
                self.action() | ingestion | {"user_id": user_id, "timestamp": last_seen}
            )
        stored_events = orders + actions
        dead_letters = self.dead_letters(stored_events, 60)
        return {
            "order_events": orders,
            "user_activity": actions,
            "dead_letters": [
                row | {"letter_id": -1 - row["letter_id"]} for row in dead_letters
            ],
            "archive_lines": self.files(
                ["data/left.json", "/data/left.json", "data/"], stored_events
            ),
            "lake_lines": self.files(DEPARTED_SHARD_FILES, stored_events),
        }

    def order(self):
        def make_line_item():
            return make_item(
                product_id=self.maybe(self.pick(PRODUCTS)),
                quantity=self.maybe(self.pick([1, 2, 0, -1])),
                price=self.maybe(self.pick([4.5, 0.25])),
            )

        return order(
            order_id=self.pick(["big", "", *[f"o{self.dice.randrange(150)}"] * 6]),
            customer_id=self.pick(USERS),
            order_date=self.near(TIME_BOUNDARIES),
            status=self.pick([*ORDER_STATUSES * 3, "Shipped"]),
            total_amount=self.pick([9.0, 4.5, 0.0, -3.25]),
            items=[
                self.maybe(make_line_item())
                for _ in range(self.pick([0, 1, 1, 1, 2, 2, 5]))
            ],
            shipping_address=make_address(
                country=self.maybe(self.pick(["SE", " se", "", " ", "ß\t"]))
            ),
        )

    def movement(self):
        return movement(
            inventory_id=f"m{self.dice.randrange(200)}",
            product_id=self.pick(PRODUCTS),
            warehouse_id=self.pick(["w1", "w1", "W1", ""]),
            quantity_change=self.pick([-600, -2, -1, -1, 0, 1, 1, 2, 600]),
            reason=self.pick([*INVENTORY_REASONS * 2, "sale", "lost"]),
            timestamp=self.near(TIME_BOUNDARIES),
        )

    def action(self):
        user = self.pick(USERS)
        session = self.pick(["", *[f"{user}-{self.dice.randrange(12)}"] * 30])
        if self.dice.random() < 0.02:
            session = f"shared{self.dice.randrange(9)}"
        metadata = {
            "session_id": self.maybe(session),
            "platform": self.pick(["web", "", None]),
        }
        return action(
            user_id=user,
            activity_type=self.pick([*ACTIVITY_TYPES * 2, "add_to_cart", "Login"]),
            ip_address=self.maybe("192.0.2.1"),
            timestamp=self.near(TIME_BOUNDARIES),
            metadata=self.maybe(metadata),
        )

    def message(self, stored_events):
        """Serialize a new or stored event, corrupting one or two fields about half the time."""
        event = self.pick(
            [
                self.pick(stored_events),
                self.pick([self.order, self.movement, self.action])(),
            ]
        )
        event = json.loads(
            json.dumps(event, default=lambda timestamp: timestamp.isoformat())
        )
        for _ in range(self.pick([0, 0, 0, 1, 1, 2])):
            self._spoil(event)
        text = json.dumps(event, ensure_ascii=self.pick([True, False]))
        edge_case_payloads = [
            *(
                text[:-5],
                text + " x",
                text + text,
                text + "]",
                text + ",1",
                f" {text}\t\r",
            ),
            *(
                "\ufeff" + text,
                text.replace('"', "'"),
                text[:-1] + ",}",
                f"[{text}]",
                "",
                "NaN",
            ),
            *(
                text[:-1] + ', "status": "shipped"}',
                '{"event_type": 5, ' + text[1:],
                "1.0",
                "null",
            ),
            text.replace('"order"', '"\\u006frder"'),
        ]
        return self.pick(edge_case_payloads) if self.dice.random() < 0.12 else text

    def _spoil(self, event):
        nested = [event.get("metadata"), event.get("shipping_address")]
        nested += event["items"] if isinstance(event.get("items"), list) else []
        target = self.pick(
            [event, event, *[part for part in nested if isinstance(part, dict)]]
        )
        field = self.pick(
            [*target, "timestamp", "event_time", "Status", "a.b", "_event_type"]
        )
        is_timestamp = field in (
            "timestamp",
            "order_date",
            "event_time",
            "ingestion_timestamp",
        )
        value = self.pick(
            self.pick([EDGE_CASE_TIMESTAMPS, EDGE_CASE_VALUES])
            if is_timestamp
            else EDGE_CASE_VALUES
        )
        if value is ABSENT:
            target.pop(field, None)
        else:
            target[field] = json.loads(json.dumps(value))

    def feed(self, stored_events, count):
        def make_bus_message(index):
            data = self.message(stored_events).encode()
            return {
                "message_id": index - 5,
                "publish_time": self.near(FEED_BOUNDARIES),
                "ordering_key": self.maybe(self.pick([*USERS, *[f"rare{index}"] * 9])),
                "producer": self.pick([None, "", "web", "Web"]),
                "data": data[:20] + b"\xff" + data[20:] if index % 70 == 9 else data,
            }

        return self.with_copies([make_bus_message(index) for index in range(count)])

    def dead_letters(self, stored_events, count):
        def make_dead_letter(index):
            failed_at = self.near(TIME_BOUNDARIES)
            ack_delay = self.pick([None, -5, 0, 0.5, 360, 1440, 7 * 1440, 8 * 1440])
            return {
                "letter_id": index,
                "error_type": self.pick(["ValueError", "ValueError", "valueerror", ""]),
                "error_message": self.pick(
                    ["at 12, 7", "at 3, ٣", "'a\n1' or 'b'", "it's 5", ""]
                ),
                "raw_data": self.message(stored_events),
                "timestamp": failed_at,
                "ack_time": (
                    None
                    if ack_delay is None
                    else failed_at + timedelta(minutes=ack_delay)
                ),
            }

        return self.with_copies([make_dead_letter(index) for index in range(count)])

    def files(self, file_names, stored_events):
        rows = [
            {
                "file_name": file_name,
                "line_no": line_no,
                "line": self.message(stored_events),
            }
            for file_name in file_names
            for line_no in range(1, 45)
        ]
        rows[0]["line"] = "\ufeff" + json.dumps(order())
        return self.dice.sample(rows, len(rows))
