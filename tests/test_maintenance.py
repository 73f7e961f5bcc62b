"""Tests for maintenance jobs: what they modify, what they preserve, and failure recovery."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from eventlake.ingestion.delivery import Outputs
from eventlake.ingestion.streams import archive_valid, ingest, load_tables
from eventlake.maintenance import evolution
from eventlake.maintenance.duplicates import deduplicate
from eventlake.maintenance.merging import merge_archive, restore_from_lake
from eventlake.maintenance.reconciliation import reconcile
from eventlake.maintenance.retention import drop_expired_partitions
from eventlake.maintenance.small_files import compact_table
from eventlake.plans import maintenance as plans
from eventlake.schemas import ACTIVITY, INVENTORY, KINDS, ORDERS
from eventlake.sinks import tables
from eventlake.streaming.runner import Runner
from tests.streams import IncrementalFileSource
from tests.support import (
    action,
    assert_same_rows,
    make_bus_messages,
    create_df,
    make_item,
    movement,
    order,
    run_named_query,
    utc,
    values,
)

NOW = utc("2026-03-31 18:00")
EARLY, LATE = utc("2026-03-01"), utc("2026-03-30")


@pytest.fixture
def outputs(spark, workspace):
    return Outputs.below(spark, workspace.root)


@pytest.fixture
def warehouse(outputs):
    return outputs.warehouse


def create_populated_table(warehouse, kind, rows):
    table = warehouse.table(kind)
    table.append(create_df(warehouse.spark, kind.export, rows))
    return table


def create_lake_lines_df(spark, files):
    rows = [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return create_df(spark, "lake_lines", rows)


def stop(_location):
    raise OSError("stopped")


def test_retention_drops_only_expired_partitions(warehouse, workspace):
    days = ["1969-12-31", "2026-03-28", "2026-03-29", "2031-01-01"]
    table = create_populated_table(
        warehouse, ACTIVITY, [action(timestamp=utc(day)) for day in days]
    )
    retained_files = {day: table.partitions()[day].files() for day in days[2:]}

    assert drop_expired_partitions(table, NOW, workspace.remove) == []
    with pytest.raises(ValueError, match="negative"):
        drop_expired_partitions(table, NOW, workspace.remove, -1)
    assert drop_expired_partitions(table, NOW, workspace.remove, 2) == days[:2]
    assert drop_expired_partitions(table, NOW, workspace.remove, 2) == []
    assert {
        day: partition.files() for day, partition in table.partitions().items()
    } == retained_files
    assert list(table.journal.partitions()) == days[2:]


def test_deduplication_recovers_from_failure_and_keeps_earliest_ingestion_time(
    warehouse, workspace
):
    rows = [action(timestamp=NOW, ingestion_timestamp=ts) for ts in (LATE, None, EARLY)]
    rows += [action(timestamp=NOW, metadata=metadata) for metadata in (None, None, {})]
    table = create_populated_table(warehouse, ACTIVITY, rows)

    with pytest.raises(OSError, match="stopped"):
        deduplicate(table, stop)
    assert table.read().drop("ingestion_timestamp").distinct().count() == 3
    for _ in range(2):
        deduplicate(table, workspace.remove)
        assert values(table.read(), "ingestion_timestamp") == [None, None, EARLY]


def test_compacts_only_closed_partitions_with_small_files(warehouse, workspace):
    create_populated_table(
        warehouse, ACTIVITY, [action(timestamp=day) for day in (EARLY, LATE, NOW)]
    )
    table = create_populated_table(
        warehouse, ACTIVITY, [action(timestamp=day) for day in (LATE, NOW)]
    )

    assert compact_table(table, NOW, workspace.remove, small_bytes=10) == []
    assert compact_table(table, NOW, workspace.remove) == ["2026-03-30"]
    assert [
        len(table.data_files(partition)) for partition in table.partitions().values()
    ] == [1, 1, 2]
    assert values(table.read(), "timestamp") == [EARLY, LATE, LATE, NOW, NOW]


def test_warehouse_compaction_preserves_all_rows(spark, data_dir):
    partitions_df = plans.compact_warehouse_tables(spark, data_dir)
    expected = run_named_query(data_dir, "rows_after_the_feed")
    assert_same_rows(partitions_df.select(expected.column_names), expected)
    rewritten_file_counts = set(values(partitions_df.filter("rewritten"), "n_files"))
    assert rewritten_file_counts == ({1} if expected.num_rows else set())


def test_archive_merge_is_idempotent(spark, warehouse):
    table = create_populated_table(
        warehouse, INVENTORY, [movement(timestamp=EARLY)] * 2
    )
    payloads = [
        movement(timestamp="2026-03-01T01:00+01:00"),
        movement(),
        movement(product_id="p2"),
    ]
    lines_df = create_lake_lines_df(spark, {"a.json": [*map(json.dumps, payloads), ""]})

    assert values(merge_archive(lines_df, warehouse), "event_id", "n_lines") == [
        ("m1", 2)
    ]
    assert merge_archive(lines_df, warehouse).isEmpty()
    assert values(table.read(), F.expr("ingestion_timestamp IS NULL")) == [
        False,
        True,
        True,
    ]


def test_restore_preserves_lineage_and_quarantines_invalid_lines(
    spark, warehouse, outputs
):
    timestamps = ["2026-03-30", "never", "2026-03-01"]
    payloads = [order(ingestion_timestamp=ts, _event_type="order") for ts in timestamps]
    # The last line is intentionally truncated.
    lines_df = create_lake_lines_df(
        spark, {"f": [*map(json.dumps, [*payloads, order(order_id=1)]), '{"event_ty']}
    )

    def restore():
        return restore_from_lake(
            lines_df, warehouse, outputs.dead_letters, "restore"
        ).count()

    assert (restore(), restore()) == (1, 0)
    assert values(warehouse.table(ORDERS).read(), "ingestion_timestamp") == [EARLY]
    assert values(warehouse.rejects.read(), "bad_field") == ["order_id"]
    assert values(outputs.dead_letters.read(), "raw_data") == ['{"event_ty']


# Synthetic lines that a naive rewrite would drop or corrupt.
EDGE_CASE_LINES = ["\ufeff{}", "", "", '{"cut', "a\rb\r", " é😀 ", "\ufeff"]
CLOSED_PARTITION_FILES = {
    f"output/order/data-20260330T00{n:02d}-000.jsonl": EDGE_CASE_LINES
    for n in range(20)
}
OPEN_PARTITION_FILES = {
    f"output/order/data-20260331T0000-00{n}.jsonl": ["x"] for n in range(2)
}
UNRELATED_FILES = {"output/order/notes.txt": ["x"]}


def test_schema_evolution_populates_existing_and_new_rows(
    spark, tmp_path, outputs, workspace
):
    warehouse = outputs.warehouse
    feed = IncrementalFileSource(spark, tmp_path, "bus_messages")

    def ingest_payloads(*payloads):
        feed.add(make_bus_messages(payloads))
        ingest(
            feed.stream(), outputs, Runner(workspace / "checkpoint")
        ).awaitTermination()

    edge_case_fields = {
        "a.b": 1,
        "Status": "x",
        "order_day": "x",
        "void": None,
        "metadata": [1],
    }
    extended_order = order(
        order_id="rich",
        gift=True,
        items=[make_item(), make_item(weight=0.5)],
        **edge_case_fields,
    )
    ingest_payloads(
        order(),
        extended_order,
        extended_order,
        *[action(metadata={"build": 7})] * 2,
        movement(once=1),
    )

    lines_df = outputs.lake.read()
    messages_df = lines_df.select(F.col("line").cast("binary").alias("data"))
    proposals_df = evolution.propose_columns(
        messages_df, warehouse.kinds(), min_sightings=2
    )
    assert values(proposals_df, "parent", "field", "decision", "data_type") == [
        ("", "Status", "name_clash", None),
        ("", "a.b", "unusable_name", None),
        ("", "gift", "add", "boolean"),
        ("", "metadata", "add", "string"),
        ("", "once", "too_rare", None),
        ("", "order_day", "name_clash", None),
        ("", "void", "always_null", None),
        ("items", "weight", "add", "double"),
        ("metadata", "build", "add", "bigint"),
    ]
    evolution.add_columns(warehouse, proposals_df)
    evolution.backfill_from_lake(warehouse, lines_df, workspace.remove)
    ingest_payloads(order(order_id="then", gift="perhaps", items=[make_item(weight=2)]))

    orders_df = warehouse.table(ORDERS).read()
    assert values(orders_df, "order_id", "gift", "metadata", "items.weight") == [
        ("o1", None, None, [None]),
        *[("rich", True, "[1]", [None, 0.5])] * 2,
        ("then", None, None, [2.0]),
    ]
    assert values(warehouse.table(ACTIVITY).read(), "metadata.build") == [7, 7]
    assert "add" not in values(
        evolution.propose_columns(messages_df, warehouse.kinds(), 2), "decision"
    )

    table_dfs = {kind: warehouse.table(kind).read() for kind in KINDS}
    reconciliation_df = reconcile(
        outputs.lake.read(), table_dfs, since=utc("2000-01-01")
    )
    assert set(values(reconciliation_df, "n_lake_only", "n_table_only")) == {(0, 0)}


def test_running_ingestion_tolerates_added_column(
    spark, tmp_path, warehouse, workspace
):
    feed = IncrementalFileSource(spark, tmp_path, "bus_messages")
    messages = make_bus_messages([order(gift=True)])
    runner = Runner(workspace / "checkpoint", every=timedelta(milliseconds=100))
    query = load_tables(feed.stream(), warehouse, runner, [ORDERS])
    try:
        proposals_df = evolution.propose_columns(
            create_df(spark, "bus_messages", messages), KINDS, 1
        )
        evolution.add_columns(warehouse, proposals_df)
        feed.add(messages)
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.table(ORDERS).read(), "order_id", "gift") == [("o1", None)]


def test_only_added_fields_are_populated(spark, data_dir, empty_shop):
    fields = plans.evolve_table_schemas(spark, data_dir).collect()
    for field in fields:
        assert field.n_new_rows <= field.n_sightings
        assert field.decision == "add" or field.n_past_rows == field.n_new_rows == 0
    assert any(field.n_new_rows for field in fields) or data_dir == empty_shop


def test_deduplication_rewrites_only_affected_partitions_in_separate_batches(
    warehouse, workspace, monkeypatch
):
    monkeypatch.setattr(tables, "FILES_PER_SWAP", 1)
    table = create_populated_table(
        warehouse, ACTIVITY, [action(timestamp=day) for day in (EARLY, LATE) * 2]
    )
    create_populated_table(
        warehouse,
        ACTIVITY,
        [action(timestamp=NOW), action(timestamp=NOW, user_id="u2")],
    )
    unaffected_files = table.partitions()["2026-03-31"].files()

    with pytest.raises(OSError, match="stopped"):
        deduplicate(table, stop)
    assert deduplicate(table, workspace.remove) == ["2026-03-30"]
    assert values(table.read(), "timestamp") == [EARLY, LATE, NOW, NOW]
    assert table.partitions()["2026-03-31"].files() == unaffected_files

    files = table.folder.files()
    assert deduplicate(table, workspace.remove) == []
    assert table.folder.files() == files


def test_compaction_merges_small_files_and_skips_large_file(warehouse, workspace):
    large_batch = [action(timestamp=LATE, user_agent=str(3**n)) for n in range(1000)]
    table = create_populated_table(warehouse, ACTIVITY, large_batch)
    (partition,) = table.partitions().values()
    large_files = table.data_files(partition)
    for _ in range(3):
        create_populated_table(warehouse, ACTIVITY, [action(timestamp=LATE)])

    assert compact_table(table, NOW, workspace.remove, small_bytes=10_000) == [
        "2026-03-30"
    ]
    assert (
        large_files.items() < table.data_files(partition).items()
        and len(table.data_files(partition)) == 2
    )
    assert table.read().count() == 1003


def test_add_columns_adds_all_eligible_fields_or_none(spark, warehouse):
    fields = {f"field{n}": n for n in range(129)} | {"long" * 50: "x"}
    messages_df = create_df(
        spark, "bus_messages", make_bus_messages([movement(**fields)])
    )
    proposals_df = evolution.propose_columns(messages_df, KINDS)
    with pytest.raises(ValueError, match="new columns"):
        evolution.add_columns(warehouse, proposals_df, absurd=100)
    assert warehouse.table(INVENTORY).schema == INVENTORY.schema
    evolution.add_columns(warehouse, proposals_df)
    assert set(warehouse.table(INVENTORY).schema.names) == {
        *INVENTORY.schema.names,
        *fields,
    }


def test_files_too_large_to_compact_are_still_counted(spark, shop):
    partitions_df = plans.compact_lake(spark, shop, target_bytes=2000)
    assert_same_rows(
        partitions_df.drop("n_files_after"), run_named_query(shop, "lake_days")
    )
    closed_file_counts = values(
        partitions_df.filter("closed"), "n_files_after", "n_files_before"
    )
    assert all(after <= before for after, before in closed_file_counts)
    assert any(1 < after < before for after, before in closed_file_counts)
