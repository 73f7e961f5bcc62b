"""End-to-end ingestion tests, including failures and restarts. Malformed messages are synthetic."""

import json
import os
import re
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from eventlake.ingestion import drill, streams
from eventlake.ingestion.delivery import Outputs, add_ingestion_timestamp
from eventlake.operators.routing import is_valid, route_messages
from eventlake.schemas import ORDERS
from eventlake.sinks.lake import LINEAGE, to_lake_line
from eventlake.sinks.tables import DayTable
from eventlake.sources.exports import Exports
from eventlake.sources.messages import BatchLimits, stream_messages
from eventlake.streaming.runner import Runner
from tests.streams import IncrementalFileSource, remove_last_commit
from tests.support import (
    PUBLISH_TIME,
    action,
    make_bus_messages,
    create_df,
    movement,
    order,
    utc,
    values,
)

SAMPLE_BATCH = [
    order(),
    movement(),
    action(),
    action(timestamp="soon"),
    "{broken",
    b"\xff",
]
SINK_COUNTS_PER_BATCH = {
    **{
        "orders": 1,
        "inventory_logs": 1,
        "user_activity": 1,
        "rejects": 1,
        "dead_letters": 2,
    },
    **{"lake_order": 1, "lake_inventory": 1, "lake_user_activity": 2},
}


@pytest.fixture
def outputs(spark, workspace):
    return Outputs.below(spark, workspace.root)


@pytest.fixture
def runner(workspace):
    return Runner(workspace / "checkpoint")


@pytest.fixture
def feed(spark, tmp_path):
    return IncrementalFileSource(spark, tmp_path, "bus_messages")


def counts(outputs):
    return dict(drill.count_outputs(outputs).collect())


def expected_sink_counts(num_batches):
    return {sink: num_batches * count for sink, count in SINK_COUNTS_PER_BATCH.items()}


def read_lake_records(outputs, route):
    lines_df = outputs.lake.read().filter(F.col("route") == route)
    return [json.loads(line) for line in values(lines_df, "line")]


def read_order_ingestion_times(outputs):
    """Return (order_id, ingestion_timestamp) pairs from the orders table and from the lake."""
    table_times = values(
        outputs.warehouse.table(ORDERS).read(), "order_id", "ingestion_timestamp"
    )
    lake_times = [
        (record["order_id"], datetime.fromisoformat(record["ingestion_timestamp"]))
        for record in read_lake_records(outputs, "order")
    ]
    return table_times, sorted(lake_times)


def test_ingest_routes_every_delivery_and_reports_metrics(feed, outputs, runner):
    feed.add(make_bus_messages(SAMPLE_BATCH) * 2)
    query = streams.ingest(feed.stream(), outputs, runner)
    query.awaitTermination()

    assert counts(outputs) == expected_sink_counts(2)
    assert query.lastProgress.observedMetrics[streams.ROUTE_METRICS_NAME].asDict() == {
        **{"num_orders": 2, "num_inventory": 2, "num_activity": 4},
        **{"num_errors": 4, "num_time_fallbacks": 2},
    }


def test_lake_line_contains_full_message_and_lineage(feed, outputs, runner):
    extra_fields = {
        "note": "Größe 😀\n",
        "a.b": None,
        "trace": {"hops": [1, 2.5, 2**70]},
    }
    payload = order(
        **extra_fields, ingestion_timestamp="1999-01-01", _event_type="forged"
    )
    start_time = datetime.now(timezone.utc) - timedelta(seconds=1)
    feed.add(
        make_bus_messages(
            ['{"status": "overruled",' + json.dumps(payload, indent=2)[1:]]
        )
    )
    streams.ingest(feed.stream(), outputs, runner).awaitTermination()

    (file,) = Path(outputs.lake.root.path).glob("output/*/*/*")
    assert file.match("order/2026-04-01/data-20260401T1000-?*.jsonl")
    (line,) = file.read_text(encoding="utf-8").splitlines()
    record = json.loads(line)
    timestamps = {
        name: record[name] for name in ("ingestion_timestamp", "_processing_timestamp")
    }
    assert record == payload | timestamps | {"_event_type": "order"}
    assert all(datetime.fromisoformat(ts) >= start_time for ts in timestamps.values())
    assert "Größe 😀" in line and "overruled" not in line
    table_times, lake_times = read_order_ingestion_times(outputs)
    assert table_times == lake_times


def test_lake_lines_match_messages_and_have_unique_keys(spark, data_dir):
    def reject_duplicate_keys(pairs):
        assert len(dict(pairs)) == len(pairs)
        return dict(pairs)

    valid_df = route_messages(
        add_ingestion_timestamp(Exports(spark, data_dir).messages())
    ).filter(is_valid())
    for data, line in valid_df.select("data", to_lake_line()).collect():
        record = json.loads(line, object_pairs_hook=reject_duplicate_keys)
        assert record == json.loads(data) | {name: record[name] for name in LINEAGE}
        assert not re.search(r"[\r\n]|\\u(?!00[01])", line)


def test_archive_assigns_events_to_event_time_windows(feed, outputs, runner):
    event_times = [
        "2026-04-01T10:00:44Z",
        "2026-04-01T10:00:45Z",
        "1969-12-31T23:59:59Z",
        "soon",
    ]
    feed.add(make_bus_messages([action(timestamp=time) for time in event_times]))
    lake = replace(outputs.lake, window=timedelta(seconds=45))
    streams.archive_valid(feed.stream(), lake, runner).awaitTermination()

    window_starts = [
        "1969-12-31 23:59:15",
        "2026-04-01 10:00:00",
        "2026-04-01 10:00:45",
    ]
    assert values(lake.read(), "window_start") == [
        *map(utc, window_starts),
        PUBLISH_TIME,
    ]
    assert lake.read(start=utc("2026-04-01 10:00"), end=PUBLISH_TIME).count() == 2


def test_dead_letters_are_json_and_preserve_raw_bytes(feed, outputs, runner):
    payloads = [b"", b"\x00\xfe\xff", ("ü\n" * 100_000).encode()]
    feed.add(make_bus_messages(payloads))
    streams.publish_dead_letters(
        feed.stream(), outputs.dead_letters, runner
    ).awaitTermination()

    assert values(outputs.dead_letters.read(), "raw_value", "raw_preview") == [
        (payloads[0], ""),
        (payloads[1], None),
        (payloads[2], "ü\n" * 50),
    ]
    files = Path(outputs.dead_letters.folder.path).glob("day=*/*.json")
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert len(records) == 3
    assert all(
        {"error_message", "error_type", "raw_data", "timestamp"} < set(x)
        for x in records
    )


def test_restart_completes_partially_written_micro_batch(
    spark, workspace, outputs, runner
):
    payloads = [
        payload
        for n in range(3)
        for payload in (order(order_id=f"o{n}"), *SAMPLE_BATCH[1:])
    ]
    messages_df = create_df(
        spark, "bus_messages", make_bus_messages(payloads)
    ).coalesce(1)
    stream_df = drill.stream_in_micro_batches(messages_df, workspace / "feed", 3)

    assert drill.ingest_until_outage(stream_df, outputs, runner)
    counts_at_failure = counts(outputs)
    assert (counts_at_failure["orders"], counts_at_failure["lake_order"]) == (2, 1)

    restarted_query = streams.ingest(stream_df, outputs, runner)
    restarted_query.awaitTermination()
    assert [progress.batchId for progress in restarted_query.recentProgress] == [1, 2]
    assert counts(outputs) == expected_sink_counts(3)
    table_times, lake_times = read_order_ingestion_times(outputs)
    assert table_times == lake_times

    streams.ingest(stream_df, outputs, runner).awaitTermination()
    assert counts(outputs) == expected_sink_counts(3)


def test_running_stream_picks_up_new_files(feed, outputs, runner):
    interval_runner = replace(runner, every=timedelta(milliseconds=100))
    query = streams.load_tables(
        feed.stream(), outputs.warehouse, interval_runner, [ORDERS]
    )
    try:
        for i in range(2):
            feed.add(
                make_bus_messages(
                    [order(order_id=f"o{i}"), movement(), order(order_id=5)]
                )
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(outputs.warehouse.table(ORDERS).read(), "order_id") == ["o0", "o1"]
    assert values(outputs.warehouse.rejects.read(), "bad_field") == [
        "order_id",
        "order_id",
    ]


def test_redeliveries_are_deduplicated_across_restart(
    feed, outputs, runner, monkeypatch
):
    original_append = DayTable.append

    def fail_on_receipts(table, rows, load=None):
        if "receipts" in table.folder.uri:
            raise OSError("stopped before the receipts")
        original_append(table, rows, load)

    feed.add(make_bus_messages(SAMPLE_BATCH) * 3)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DayTable, "append", fail_on_receipts)
        streams.ingest_once(feed.stream(), outputs, runner).awaitTermination()

    feed.add(
        make_bus_messages(SAMPLE_BATCH) + make_bus_messages(SAMPLE_BATCH, first_id=100)
    )
    streams.ingest_once(feed.stream(), outputs, runner).awaitTermination()
    assert counts(outputs) == expected_sink_counts(2)
    assert outputs.warehouse.receipts(streams.STREAM_FEED).read().count() == 12


def test_replay_starts_at_seek_time_and_is_idempotent(spark, feed, outputs, workspace):
    before_seek_time = PUBLISH_TIME - timedelta(microseconds=1)
    feed.add(
        make_bus_messages(SAMPLE_BATCH, 100, before_seek_time)
        + make_bus_messages(SAMPLE_BATCH) * 2
    )
    for attempt in ("first", "second"):
        runner = Runner(workspace / attempt)
        streams.replay(
            spark, feed.path, outputs, runner, PUBLISH_TIME, PUBLISH_TIME
        ).awaitTermination()
        assert counts(outputs) == expected_sink_counts(1)


def test_replay_rejects_seek_time_outside_retention(spark, feed, outputs, runner):
    after_retention = PUBLISH_TIME + timedelta(days=7, seconds=1)
    with pytest.raises(ValueError, match="retained"):
        streams.replay(spark, feed.path, outputs, runner, PUBLISH_TIME, after_retention)


def test_merge_deduplicates_equivalent_events(feed, outputs, runner, workspace):
    equivalent_order = order(order_date="2026-04-01T12:00:30+02:00", total_amount=1)
    feed.add(make_bus_messages([order(), equivalent_order]))
    feed.add(make_bus_messages([order(), order(status="shipped")], first_id=10))

    def run_merge(runner):
        query = streams.load_tables(
            feed.stream(), outputs.warehouse, runner, [ORDERS], merge=True
        )
        query.awaitTermination()
        return values(outputs.warehouse.table(ORDERS).read(), "status")

    assert run_merge(runner) == ["pending", "shipped"]
    remove_last_commit(runner)
    assert (
        run_merge(runner)
        == run_merge(Runner(workspace / "anew"))
        == ["pending", "shipped"]
    )


def test_late_file_is_ingested_regardless_of_age(spark, feed, outputs, runner):
    for i, age in enumerate((timedelta(), timedelta(days=400))):
        feed.add(make_bus_messages(SAMPLE_BATCH))
        mtime = (datetime.now() - age).timestamp()
        os.utime(max(feed.folder.iterdir()), (mtime, mtime))
        streams.ingest(
            stream_messages(spark, feed.path), outputs, runner
        ).awaitTermination()
        assert counts(outputs) == expected_sink_counts(i + 1)


def test_backlog_is_split_into_micro_batches_by_size_limit(
    spark, feed, outputs, runner
):
    for _ in range(3):
        feed.add(make_bus_messages(SAMPLE_BATCH))
    stream_df = stream_messages(spark, feed.path, increments=BatchLimits(file_bytes=1))
    query = streams.publish_dead_letters(stream_df, outputs.dead_letters, runner)
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [6, 6, 6]


@pytest.mark.parametrize("mode", ["every delivery", "once", "replay"])
def test_counters_are_readable_while_query_is_active(
    spark, feed, outputs, runner, caplog, mode
):
    runner = replace(runner, every=timedelta(milliseconds=100))
    feed.add(make_bus_messages(SAMPLE_BATCH) * 2)
    caplog.set_level("INFO", "eventlake")
    if mode == "replay":
        query = streams.replay(
            spark, feed.path, outputs, runner, PUBLISH_TIME, PUBLISH_TIME
        )
    else:
        job = streams.ingest_once if mode == "once" else streams.ingest
        query = job(feed.stream(), outputs, runner)
    try:
        query.processAllAvailable()
        counters_df = outputs.warehouse.counters(streams.STREAM_FEED).read()
        expected = (2, 4) if mode == "every delivery" else (1, 2)
        assert values(counters_df, "num_orders", "num_errors") == [expected]
        assert query.isActive and "num_time_fallbacks" in caplog.text
    finally:
        query.stop()
