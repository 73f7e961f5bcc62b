"""Tests for idempotent loads, date-partitioned tables, keyed tables and deletion safeguards."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from eventlake.plans.defaults import EXPORT_TIME
from eventlake.reports.dashboards import register_views
from eventlake.schemas import ACTIVITY, KINDS, ORDERS
from eventlake.sinks.keyed import DELETED, KeyedTable
from eventlake.sinks.loads import append_idempotent
from eventlake.sinks.warehouse import Warehouse
from eventlake.sources.exports import Exports
from eventlake.sources.lines import list_files, read_lines
from eventlake.storage import Location
from tests.support import assert_same_rows, utc, values


def make_writer(*file_names):
    def write(directory):
        for file_name in file_names:
            (directory / file_name).write_json(file_name)

    return write


def test_failed_write_leaves_no_visible_files(spark, workspace):
    def write_then_fail(directory):
        make_writer("half")(directory)
        raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        append_idempotent(spark, workspace.root, "load", write_then_fail)
    assert workspace.root.children() == []
    append_idempotent(spark, workspace.root, "load", make_writer("whole"))
    assert workspace.root.children() == ["whole"]


def test_failed_publish_resumes_without_rewriting(spark, workspace):
    conflicting_dir = workspace / "b"
    (conflicting_dir / "file").write_json({})
    with pytest.raises(PythonException, match="renaming"):
        append_idempotent(spark, workspace.root, "load", make_writer("a", "b"))
    workspace.remove(conflicting_dir)
    append_idempotent(spark, workspace.root, "load", make_writer("other"))
    assert workspace.root.children() == ["a", "b"]


def test_only_successful_task_attempts_are_published(spark, workspace):
    append_idempotent(
        spark,
        workspace.root,
        "load",
        lambda d: make_writer("lost/a", "kept/b")(d) or ["kept"],
    )
    assert workspace.root.children() == ["b"]


def test_workspace_rejects_deletes_outside_its_root(spark, workspace, tmp_path):
    parent = Location.of(spark, tmp_path)
    (parent / "precious").write_json({})
    for external_path in (
        parent,
        parent / f"{workspace.name}x",
        workspace / "../precious",
    ):
        with pytest.raises(PermissionError):
            workspace.remove(external_path)
    assert (parent / "precious").exists()


@pytest.fixture(scope="module")
def warehouse(spark, awkward_shop, tmp_path_factory):
    warehouse_dir = Location.of(spark, tmp_path_factory.mktemp("warehouse"))
    return Warehouse(spark, warehouse_dir).import_tables(
        Exports(spark, awkward_shop).tables()
    )


@pytest.mark.parametrize("kind", KINDS, ids=lambda kind: kind.table)
def test_imported_table_matches_source_and_is_clustered(
    spark, warehouse, awkward_shop, kind
):
    table = warehouse.table(kind)
    assert_same_rows(
        table.read().drop(kind.day_column), Exports(spark, awkward_shop).table(kind)
    )
    files = list(Path(table.folder.path).glob(f"{kind.day_column}=*/*.parquet"))
    assert len(files) == len(table.partitions()) > 1
    for file in files:
        rows = pq.ParquetFile(file).read().to_pylist()
        cluster_keys = [[row[column] for column in kind.cluster_by] for row in rows]
        assert cluster_keys == sorted(cluster_keys)
        assert {str(row[kind.time_field].date()) for row in rows} == {
            file.parent.name[-10:]
        }


def test_scan_requires_time_bound_in_strict_mode(warehouse):
    table = warehouse.table(ACTIVITY)
    with pytest.raises(ValueError, match="needs a bound"):
        table.scan()
    split_time = utc("2026-03-10 06:00")
    combined_df = table.scan(end=split_time).union(table.scan(start=split_time))
    assert_same_rows(combined_df, table.scan(strict=False))


def test_scan_prunes_partitions_outside_time_range(spark, awkward_shop, workspace):
    isolated_warehouse = Warehouse(spark, workspace.root)
    table = isolated_warehouse.import_tables(
        {ORDERS: Exports(spark, awkward_shop).table(ORDERS)}
    ).table(ORDERS)
    for file in Path(table.folder.path).glob("*/*.parquet"):
        if file.parent.name != "order_day=2026-03-24":
            file.write_text("made-up damage")
    assert table.scan(utc("2026-03-24"), utc("2026-03-25")).count() > 0


@pytest.mark.parametrize("small_bytes", [0, 1 << 20], ids=["as changes", "in full"])
def test_keyed_table_upserts_and_deletes_match_reference_dict(
    spark, workspace, small_bytes
):
    table, expected = KeyedTable(spark, workspace.root, small_bytes), {}
    table.create(spark.sql("SELECT 1 AS key, 1 AS value").schema, ["key"])
    assert table.read().count() == 0
    for step in range(28):
        changes = [(key, step, (step + key) % 3 == 0) for key in {step % 5, step % 7}]
        changes_df = spark.sql(f"VALUES {str(changes)[1:-1]}").toDF(
            "key", "value", DELETED
        )
        assert table.upsert(changes_df, f"load{step}")
        assert not table.upsert(changes_df, f"load{step}")
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        if step % 4 == 0:
            actual = values(KeyedTable(spark, workspace.root).read(), "key", "value")
            assert actual == sorted(
                pair for pair in expected.items() if pair[1] is not None
            )
    assert len(workspace.root.children()) <= 12


def test_incremental_upserts_do_not_rewrite_base_files(spark, workspace):
    table = KeyedTable(spark, workspace.root, small_bytes=0)
    base_df = spark.range(100_000)
    table.create(base_df.schema, ["id"])
    table.upsert(base_df, "bulk")
    base_files = set(table.read().inputFiles())
    for step in range(20):
        table.upsert(
            spark.sql(f"SELECT {step}L AS id, true AS {DELETED}"), f"load{step}"
        )
    assert base_files < set(table.read().inputFiles())
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 6
    assert tuple(table.read().agg(F.min("id"), F.count("*")).first()) == (
        20,
        100_000 - 20,
    )


def test_rows_expire_from_view_as_clock_advances(spark, warehouse):
    clock = F.expr(
        "timestamp(reflect('java.lang.System', 'getProperty', 'test.clock'))"
    )
    register_views(warehouse, clock)

    def get_earliest_day(as_of):
        spark._jvm.System.setProperty("test.clock", as_of)
        return str(
            spark.sql("SELECT min(activity_day) FROM v_user_engagement").first()[0]
        )

    assert [get_earliest_day("2026-04-01"), get_earliest_day("2026-04-05")] == [
        "2026-03-25",
        "2026-03-29",
    ]


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 1000])
def test_read_lines_preserves_bytes_for_any_split_size(spark, tmp_path, split_bytes):
    lines = [
        b"\xef\xbb\xbfmark",
        b"",
        b"",
        b"a\rb\r",
        b"\xff",
        b"a longer line",
        b"last",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/_unended").write_bytes(b"\n".join(lines))
    (tmp_path / "in/.ended").write_bytes(b"\n".join(lines) + b"\n")
    (tmp_path / "in/packed.gz").write_bytes(gzip.compress(b"\n".join(lines)))
    (tmp_path / "in/empty").write_bytes(b"")
    root = Location.of(spark, tmp_path)
    lines_df = read_lines(list_files(spark, root, ["in", "absent"]), root, split_bytes)
    assert values(lines_df, F.col("line").cast("binary")) == sorted(lines * 3)
