"""Tests for the launcher's command-line arguments and Kafka options (no broker required)."""

import json
from datetime import timedelta

import pytest
from eventlake.ingestion.launcher import launch, parse_options
from eventlake.schemas import ORDERS
from eventlake.sinks.counters import CounterStore
from eventlake.sources.messages import kafka_options
from tests.streams import IncrementalFileSource
from tests.support import make_bus_messages, order, values

REQUIRED_ARGS = {"--source": "in", "--lake": "lake", "--warehouse": "tables"}


def options(*extra_args, without=None):
    required_args = [
        arg for pair in REQUIRED_ARGS.items() if pair[0] != without for arg in pair
    ]
    return parse_options([*required_args, *extra_args])


def test_defaults_to_streaming_with_one_minute_windows():
    parsed = options()
    assert (parsed.is_backfill, parsed.window_size_seconds) == (
        False,
        timedelta(seconds=60),
    )


@pytest.mark.parametrize("name", REQUIRED_ARGS)
def test_exits_when_required_argument_is_missing(name):
    with pytest.raises(SystemExit):
        options(without=name)


def test_boolean_flag_accepts_common_spellings():
    assert all(
        options("--is_backfill", value).is_backfill
        for value in "Yes TRUE t Y 1".split()
    )
    assert not any(
        options("--is_backfill", value).is_backfill
        for value in "NO false F n 0".split()
    )
    assert options("--is_backfill").is_backfill


@pytest.mark.parametrize(
    "argument",
    [
        "--is_backfill=maybe",
        "--is_backfill=",
        "--window_size_seconds=0",
        "--clock=noon",
    ],
)
def test_rejects_invalid_argument_values(argument):
    with pytest.raises(SystemExit):
        options(argument)


def test_dead_letters_and_checkpoint_default_to_warehouse_path(spark, tmp_path):
    feed = IncrementalFileSource(spark, tmp_path, "bus_messages")
    path_args = [
        f"--source={feed.path}",
        f"--lake={tmp_path}/a lake",
        f"--warehouse={tmp_path}/store",
    ]
    for _ in range(2):
        feed.add(make_bus_messages([order(), "{made-up broken text"]))
        outputs = launch(spark, parse_options([*path_args, "--drop_redeliveries"]))

    assert outputs.dead_letters.folder.path == f"{tmp_path}/store/dead_letters"
    sinks = [outputs.warehouse.table(ORDERS), outputs.lake, outputs.dead_letters]
    assert [sink.read().count() for sink in sinks] == [1, 1, 1]


def test_drain_records_counters_and_cannot_share_checkpoint_with_stream(
    spark, tmp_path, workspace
):
    feed = IncrementalFileSource(spark, tmp_path, "bus_messages")
    counter_store = CounterStore(spark, workspace / "ledger")
    path_args = [
        f"--source={feed.path}",
        f"--lake={tmp_path}/lake",
        f"--warehouse={tmp_path}/store",
    ]
    drain_args = [
        *path_args,
        "--drain",
        "--increment_messages=2",
        f"--ledger={counter_store.folder.uri}",
    ]
    for count in (3, 1):
        feed.add(make_bus_messages([order()] * count))
        launch(spark, parse_options(drain_args))

    assert [n_read for _, n_read in values(counter_store.read(), "load", "n_read")] == [
        2,
        1,
        1,
    ]
    with pytest.raises(ValueError, match="--drain"):
        launch(spark, parse_options(path_args))
    with pytest.raises(SystemExit):
        options("--drain", "--drop_redeliveries")


def test_kafka_options_limit_offsets_per_trigger():
    assert int(kafka_options("kafka://a:9092/events")["maxOffsetsPerTrigger"]) > 0
    max_messages = options("--increment_messages=500").increment_messages
    assert (
        kafka_options("kafka://a:9092/events", None, max_messages)[
            "maxOffsetsPerTrigger"
        ]
        == "500"
    )


@pytest.mark.parametrize("pattern", ["data/*.json", "./d?ta//*.json"])
def test_backfill_reads_every_matching_file_byte_for_byte(spark, tmp_path, pattern):
    line = json.dumps(order())
    files = {
        "a b+%.json": line,
        "_b.json": line,
        ".c.json": line,
        "mark.json": f"\ufeff{line}",
    }
    (tmp_path / "in/data").mkdir(parents=True)
    for name, text in (files | {"other.JSON": line}).items():
        (tmp_path / "in/data" / name).write_text(text, encoding="utf-8")
    path_args = [
        f"--source={tmp_path}/in",
        f"--lake={tmp_path}/lake",
        f"--warehouse={tmp_path}/store",
    ]
    outputs = launch(
        spark, parse_options([*path_args, "--is_backfill", f"--path_pattern={pattern}"])
    )
    assert values(outputs.warehouse.receipts("backfill").read(), "origin", "route") == [
        (f"data/{name}", "error" if name == "mark.json" else "order")
        for name in sorted(files)
    ]
