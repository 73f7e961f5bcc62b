"""Tests for streaming results across out-of-order micro-batches and restarts."""

from functools import partial

import pytest

from eventlake.functions.times import DAY
from eventlake.ingestion.streams import load_tables
from eventlake.monitoring import alerts, feed
from eventlake.plans.defaults import EXPORT_TIME
from eventlake.reports import dashboards
from eventlake.schemas import ORDERS
from eventlake.sinks.keyed import KeyedTable
from eventlake.sinks.warehouse import Warehouse
from eventlake.sources.exports import Exports
from eventlake.sources.files import stream_parquet
from eventlake.streaming import rolling
from eventlake.streaming.carts import track_conversions
from eventlake.streaming.dashboards import track_daily_orders, track_low_stock
from eventlake.streaming.order_state import track_orders
from eventlake.streaming.runner import Runner
from eventlake.streaming.unique_events import (
    IDENTITY_COLUMNS,
    drop_resent,
    unique_events_table,
)
from eventlake.streaming.visits import track_visits
from tests.streams import IncrementalFileSource, remove_last_commit
from tests.support import (
    action,
    assert_same_rows,
    make_bus_messages,
    movement,
    order,
    sql,
    run_named_query,
    utc,
    values,
)

NUM_INCREMENTS = 3


def make_aggregation_job(aggregate_fn, *key_columns):
    return lambda df, target, runner: runner.keep_current(
        aggregate_fn(df), target, key_columns
    )


def bind_export_time(job):
    return lambda df, target, runner: job(df, EXPORT_TIME, target, runner)


@pytest.fixture
def runner(workspace):
    return Runner(workspace / "checkpoint")


@pytest.fixture
def result(spark, workspace):
    """Return a keyed table that stores deltas on top of a snapshot, as a large table would."""
    return KeyedTable(spark, workspace / "result", small_bytes=0)


@pytest.fixture
def run_in_increments(spark, tmp_path, awkward_shop, runner):
    def run(job, target, *table_names):
        sources = [IncrementalFileSource(spark, tmp_path, name) for name in table_names]
        rows_per_table = [
            sql(awkward_shop, f"FROM {name}").to_pylist() for name in table_names
        ]
        for increment in range(NUM_INCREMENTS):
            for source, rows in zip(sources, rows_per_table):
                source.add(rows[increment::NUM_INCREMENTS])
            job(
                *[source.stream() for source in sources], target, runner
            ).awaitTermination()
            if increment == 1:
                remove_last_commit(runner)
        return target.read()

    return run


def test_incremental_order_state_matches_batch(
    spark, run_in_increments, result, awkward_shop
):
    job = partial(track_orders, Exports(spark, awkward_shop).table(ORDERS))
    state_df = run_in_increments(job, result, "bus_messages")
    assert_same_rows(state_df, run_named_query(awkward_shop, "upsert_order_state"))


def test_resent_events_are_deduplicated_and_unmodified(
    spark, run_in_increments, workspace, awkward_shop
):
    deduplicated_df = run_in_increments(
        drop_resent, unique_events_table(spark, workspace / "out"), "bus_messages"
    )
    assert_same_rows(
        deduplicated_df.select(*IDENTITY_COLUMNS),
        run_named_query(awkward_shop, "distinct_events"),
    )
    messages_df = Exports(spark, awkward_shop).messages()
    assert deduplicated_df.select(messages_df.columns).exceptAll(messages_df).isEmpty()


def test_restocked_product_leaves_low_stock_and_reenters_with_full_totals(
    spark, tmp_path, workspace, runner
):
    inventory_source = IncrementalFileSource(spark, tmp_path, "inventory_logs")
    low_stock_table = KeyedTable(spark, workspace / "low")
    for change, expected in [(-5, [(-5, 1)]), (5, []), (-1, [(-1, 3)])]:
        inventory_source.add([movement(quantity_change=change, timestamp=EXPORT_TIME)])
        track_low_stock(
            inventory_source.stream(), EXPORT_TIME, low_stock_table, runner
        ).awaitTermination()
        assert (
            values(low_stock_table.read(), "net_quantity_change", "transaction_count")
            == expected
        )


def test_late_event_merges_two_sessions(spark, tmp_path, result, runner):
    activity_source = IncrementalFileSource(spark, tmp_path, "user_activity")
    for times, expected in [
        (["10:00", "11:00"], [1, 1]),
        (["10:30", "11:30:00.000001"], [1, 3]),
    ]:
        activity_source.add(
            [action(timestamp=utc(f"2026-03-01 {time}")) for time in times]
        )
        track_visits(activity_source.stream(), result, runner).awaitTermination()
        assert values(result.read(), "n_events") == expected


def test_late_order_marks_abandoned_cart_as_converted(spark, tmp_path, result, runner):
    activity_source = IncrementalFileSource(spark, tmp_path, "user_activity")
    order_source = IncrementalFileSource(spark, tmp_path, "order_events")
    activity_source.add(
        [action(activity_type="add_to_cart", timestamp=utc("2026-03-01 23:30"))]
    )
    for time, expected in [
        ("00:30:00.000001", None),
        ("00:30", "00:30"),
        ("00:10", "00:10"),
    ]:
        order_source.add([order(order_id=time, order_date=utc(f"2026-03-02 {time}"))])
        track_conversions(
            activity_source.stream(), order_source.stream(), result, runner
        ).awaitTermination()
        assert values(result.read(), "order_id", "abandoned") == [
            (expected, expected is None)
        ]


def test_dashboard_updates_as_ingestion_appends_to_table(
    spark, tmp_path, workspace, result
):
    message_source = IncrementalFileSource(spark, tmp_path, "bus_messages")
    warehouse = Warehouse(spark, workspace / "w")
    table = warehouse.table(ORDERS)
    table.create()
    orders_df = stream_parquet(spark, table.folder.uri, ORDERS.schema)
    for day in ("2026-03-30", "2026-03-31"):
        message_source.add(
            make_bus_messages([order(order_date=day), order(order_date="2026-03-30")])
        )
        load_tables(
            message_source.stream(), warehouse, Runner(workspace / "a")
        ).awaitTermination()
        track_daily_orders(
            orders_df, EXPORT_TIME, result, Runner(workspace / "b")
        ).awaitTermination()
    assert values(result.read(), "n_rows") == [1, 3]


def test_watermark_evicts_old_alert_state_but_keeps_output_rows(
    spark, tmp_path, result, runner
):
    message_source = IncrementalFileSource(spark, tmp_path, "bus_messages")
    for hour, num_errors in (("10", 11), ("12", 10)):
        message_source.add(
            make_bus_messages([""] * num_errors, published=utc(f"2026-04-01 {hour}:00"))
        )
    error_rates_df = alerts.error_rate(
        message_source.stream().withWatermark("publish_time", "10 minutes")
    )
    query = runner.keep_current(error_rates_df, result, ["window_start"])
    query.awaitTermination()
    assert values(result.read(), "n_errors", "breach") == [(10, False), (11, True)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_incremental_delay_percentiles_match_batch(
    spark, run_in_increments, result, awkward_shop
):
    job = make_aggregation_job(feed.publication_delays, "route", "publish_hour")
    expected_df = feed.publication_delays(Exports(spark, awkward_shop).messages())
    assert_same_rows(run_in_increments(job, result, "bus_messages"), expected_df)


@pytest.mark.parametrize(
    ("figures", "report"),
    [
        (rolling.DAILY_ORDERS, dashboards.daily_order_summary),
        (rolling.LOW_STOCK, dashboards.low_stock),
        (rolling.ENGAGEMENT, dashboards.engagement),
    ],
)
def test_rolling_dashboard_expires_rows_as_clock_advances(
    spark, run_in_increments, workspace, awkward_shop, figures, report
):
    now, row_counts = EXPORT_TIME, []
    dashboard = rolling.RollingDashboard(
        spark, workspace / "board", figures, clock=lambda: now
    )
    run_in_increments(
        lambda df, _, runner: dashboard.track(df, runner),
        dashboard,
        figures.kind.export,
    )
    source_df = Exports(spark, awkward_shop).table(figures.kind)
    for now in (EXPORT_TIME, EXPORT_TIME + 2.5 * DAY, EXPORT_TIME + 40 * DAY):
        actual_df, expected_df = dashboard.read(), report(source_df, now)
        common_columns = [
            name for name in expected_df.columns if name in actual_df.columns
        ]
        assert_same_rows(
            actual_df.select(common_columns), expected_df.select(common_columns)
        )
        row_counts.append(actual_df.count())
    assert row_counts[0] > row_counts[-1]
