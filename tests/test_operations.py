"""Tests for operational jobs: stored outputs, failure recovery and idempotent reruns.

All accounts and malformed messages are synthetic test data.
"""

import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from eventlake.ingestion import drill
from eventlake.ingestion.backlog import (
    Backlog,
    read_numbered_receipts,
    get_consumer_lag,
)
from eventlake.ingestion.delivery import Outputs
from eventlake.maintenance.upkeep import run_maintenance
from eventlake.monitoring.notifications import (
    ERROR_RATE,
    DeploymentConfig,
    find_incidents,
    enqueue_notifications,
)
from eventlake.reports.profiles import build_account_profiles, store_profiles
from eventlake.schemas import INVENTORY
from eventlake.sinks import loads
from eventlake.sinks.keyed import KeyedTable
from eventlake.sinks.lake import Lake
from eventlake.sources.messages import BatchLimits
from eventlake.streaming.runner import Runner
from eventlake.streaming.views import Clock, PublishedDashboards
from tests.streams import IncrementalFileSource, remove_last_commit
from tests.support import (
    action,
    make_bus_messages,
    create_df,
    movement,
    order,
    sql,
    utc,
    values,
)
from tests.test_maintenance import create_populated_table, stop

OLD = utc("2026-02-10 12:00")
NOW = utc("2026-03-31 18:00")
CUTOFF = utc("2026-03-01")
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)


@pytest.fixture
def outputs(spark, workspace):
    return Outputs.below(spark, workspace.root)


def get_file_mtimes(location):
    return {path: path.stat().st_mtime_ns for path in Path(location.path).rglob("*")}


def make_dead_letter(letter_id, text):
    return {"letter_id": letter_id, "raw_data": text, "timestamp": NOW}


def test_interrupted_drain_resumes_with_different_batch_limit(
    spark, tmp_path, workspace, outputs, monkeypatch
):
    source = IncrementalFileSource(spark, tmp_path, "bus_messages")
    source.add(make_bus_messages([order()] * 3, published=OLD))
    source.add(make_bus_messages([order()] * 2, first_id=3, published=NOW))
    backlog = Backlog(spark, source.path, workspace / "backlog")
    original_append = Lake.append

    def fail_second_append(lake, events, load_id):
        return (
            stop(lake.root)
            if load_id.endswith("-2")
            else original_append(lake, events, load_id)
        )

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(Lake, "append", fail_second_append)
        backlog.drain(outputs, BatchLimits(file_bytes=1, messages=2))
    assert values(backlog.reports(), "increment_no", "n_waiting") == [(1, 3)]

    backlog.drain(outputs, BatchLimits(file_bytes=1, messages=5))
    reports = values(backlog.reports(), "increment_no", "n_waiting", "oldest_waiting")
    assert reports == [(1, 3, OLD), (2, 2, NOW), (3, 0, None)]
    assert values(read_numbered_receipts(outputs), "increment_no") == [1, 1, 2, 3, 3]
    row_counts = dict(drill.count_outputs(outputs).collect())
    assert row_counts["orders"] == row_counts["lake_order"] == 5


def test_consumer_lag_sums_offset_differences_across_partitions():
    source = {
        "endOffset": {"t": {"0": 7, "1": 3}},
        "latestOffset": {"t": {"0": 9, "1": 3, "2": 4}},
    }
    assert get_consumer_lag({"sources": [source]}) == 6


def test_maintenance_skips_clean_partitions_and_resumes_after_failure(
    workspace, outputs
):
    unique_row = movement(timestamp=NOW - 2 * DAY)
    duplicate_row = movement(timestamp=NOW - DAY)
    table = create_populated_table(
        outputs.warehouse, INVENTORY, [unique_row, duplicate_row, duplicate_row]
    )
    mtimes_before = get_file_mtimes(table.partitions()["2026-03-29"])
    with pytest.raises(OSError, match="stopped"):
        run_maintenance(outputs.warehouse, NOW, stop)
    run_maintenance(outputs.warehouse, NOW, workspace.remove)
    assert values(table.read(), "timestamp") == [NOW - 2 * DAY, NOW - DAY]
    assert get_file_mtimes(table.partitions()["2026-03-29"]) == mtimes_before


def test_restock_expires_from_view_without_new_events(
    spark, tmp_path, workspace, outputs
):
    clock = Clock(spark, workspace / "clock")
    source = IncrementalFileSource(spark, tmp_path, "inventory_logs")
    dashboards = PublishedDashboards(outputs.warehouse, clock)
    runner = Runner(workspace / "progress")
    source.add(
        [movement(timestamp=NOW - DAY, quantity_change=9), movement(timestamp=NOW)]
    )
    for _ in range(2):
        dashboards.track(INVENTORY, source.stream(), runner).awaitTermination()
        remove_last_commit(runner)
    for elapsed, expected in (
        (6 * DAY, []),
        (6 * DAY + timedelta.resolution, [-2]),
        (8 * DAY, []),
    ):
        clock.advance_to(NOW + elapsed)
        assert (
            values(spark.table("v_inventory_low_stock"), "net_quantity_change")
            == expected
        )


def test_view_prunes_partitions_before_lookback_window(spark, workspace, outputs):
    rows = [movement(timestamp=OLD), movement(timestamp=NOW)]
    table = create_populated_table(outputs.warehouse, INVENTORY, rows)
    clock = Clock(spark, workspace / "clock")
    for file in Path(table.partitions()["2026-02-10"].path).glob("*.parquet"):
        file.write_text("made-up damage, which would fail any read")
    dashboards = PublishedDashboards(outputs.warehouse, clock)
    clock.advance_to(NOW)
    assert values(dashboards.read(), "transaction_count") == [1]


def test_incident_notifications_are_deduplicated_and_close_is_rescheduled(
    spark, workspace
):
    outbox = KeyedTable(spark, workspace / "outbox")
    for minutes in ([0], [0, 30, 61]):
        windows = [(NOW + minute * MINUTE, 11) for minute in minutes]
        firing_df = spark.createDataFrame(windows, "window_start timestamp, n long")
        enqueue_notifications(
            ERROR_RATE.incidents(firing_df, "n"), outbox, DeploymentConfig("staging")
        )
    expected = [(1, "opened"), (61, "closed"), (62, "opened"), (92, "closed")]
    assert values(outbox.read(), "due_at", "change") == [
        (NOW + m * MINUTE, c) for m, c in expected
    ]
    labels = values(outbox.read(), "policy", "severity", "environment")
    assert set(labels) == {("alert_error_rate", "critical", "staging")}


def test_low_throughput_alert_is_enabled_only_in_prod(spark):
    empty_dfs = create_df(spark, "bus_messages", []), create_df(
        spark, "dead_letters", []
    )
    period = NOW, NOW + 10 * MINUTE
    assert find_incidents(*empty_dfs, period, period).count() == 0
    assert values(
        find_incidents(*empty_dfs, period, period, DeploymentConfig("prod")),
        "n_windows",
    ) == [2]
    with pytest.raises(ValueError, match="environment"):
        DeploymentConfig("production")


def test_store_profiles_deletes_accounts_missing_from_source(spark, workspace):
    table = KeyedTable(spark, workspace / "profiles")
    orders_df = create_df(spark, "order_events", [])
    for user_ids in ("ab", "bc"):
        activity_df = create_df(
            spark, "user_activity", [action(user_id=u, timestamp=NOW) for u in user_ids]
        )
        store_profiles(build_account_profiles(activity_df, orders_df), table)
    assert values(table.read(), "account_id") == ["b", "c"]
