"""Compact the lake's small files into larger ones per event type and closed day."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.times import to_utc, timestamp_lit
from eventlake.operators.ordering import running_total
from eventlake.session import cached, materialise
from eventlake.sinks.lake import Lake, file_name, with_indexed_window, with_window
from eventlake.sinks.loads import finish_swaps, swap_files
from eventlake.sinks.text_files import write_text_files
from eventlake.sources.lines import index_name, read_lines
from eventlake.storage import Location, RemoveFn, unique_name

TARGET_FILE_BYTES = 256 << 20
GROUP_FILES = 20_000
GROUP_BYTES = 64 << 30

DAY_KEY = ["route", "window_day"]

_CHECK_COLUMNS = ["n_lines", "n_bytes", "checksum"]


def is_day_closed(now: datetime) -> Column:
    """Return whether ``window_day`` has ended as of ``now``."""
    return F.col("window_day") < F.to_date(timestamp_lit(now))


def is_small_file(target_bytes: int) -> Column:
    """Return whether ``file_bytes`` is under half the target size, and so worth compacting."""
    return F.col("file_bytes") < target_bytes // 2


def compact(
    lake: Lake,
    now: datetime,
    remove: RemoveFn,
    target_bytes: int = TARGET_FILE_BYTES,
    since: datetime | None = None,
    files_per_group: int = GROUP_FILES,
) -> DataFrame:
    """Compact small files from days before today, and return the input file and line counts.

    No line is changed, added or dropped, and each keeps its window. Files of at least half the
    target size are skipped, as are days whose small file count cannot be reduced.
    Pass ``since`` to avoid listing earlier days.

    Files are processed in groups of about ``files_per_group``, each committed in its own swap, so
    an interruption loses at most one group's work. New files replace the old ones only after they
    have been read back and verified to contain the same lines.
    """
    spark, compaction_stats = lake.spark, []
    finish_swaps(spark, lake.root, remove)
    today = to_utc(now).replace(hour=0, minute=0, second=0, microsecond=0)
    small_files_df = _with_day(lake.files(since, today)).filter(
        is_small_file(target_bytes)
    )
    grouped_df = materialise(
        _assign_compaction_groups(
            materialise(small_files_df), target_bytes, files_per_group
        )
    )
    for (group,) in sorted(grouped_df.select("group").distinct().collect()):
        files = grouped_df.filter(F.col("group") == group)
        file_rows = files.select("file_name", "indexed").collect()
        old_files = [name for name, _ in file_rows] + [
            index_name(name) for name, indexed in file_rows if indexed
        ]
        # Opening many small files dominates the cost, so cache the lines to read them only once.
        with cached(with_indexed_window(read_lines(files, lake.root))) as lines:
            expected = compute_daily_stats(lines).collect()
            swap_files(
                spark, lake.root, old_files, partial(_merge, lines, expected), remove
            )
        compaction_stats += [row[:4] for row in expected]
    counts_df = spark.createDataFrame(
        compaction_stats, "route string, window_day date, files long, lines long"
    )
    sum_exprs = [F.sum(name).alias(f"n_{name}") for name in ("files", "lines")]
    return counts_df.groupBy(*DAY_KEY).agg(*sum_exprs)


def compute_daily_stats(lines: DataFrame) -> DataFrame:
    """Compute file, line and byte counts and a checksum per route and day.

    The checksum covers lines and their windows, and is independent of row order.
    """
    file_stats_df = (
        _with_day(lines)
        .groupBy(*DAY_KEY, "file_name")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("sum(octet_length(line)) AS n_bytes"),
            F.expr(
                "sum(cast(xxhash64(line, window_start) AS decimal(20))) AS checksum"
            ),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in _CHECK_COLUMNS]
    return file_stats_df.groupBy(*DAY_KEY).agg(
        F.count("*").alias("n_files"), *sum_exprs
    )


def _with_day(lines: DataFrame) -> DataFrame:
    return lines.withColumn("window_day", F.to_date("window_start"))


def _assign_compaction_groups(
    files: DataFrame, target_bytes: int, files_per_group: int
) -> DataFrame:
    """Assign each file to an output ``shard`` within its day, and each shard to a ``group``.

    A shard covers consecutive windows. Shards with only one input file are excluded.
    """
    weight = F.greatest(F.col("file_bytes"), F.lit(target_bytes / files_per_group))
    preceding_weight = (
        running_total(weight, DAY_KEY, ["window_start", "file_name"]) - weight
    )
    total_weight = F.sum(weight).over(Window.partitionBy(*DAY_KEY))
    sharded_df = files.withColumn(
        "shard",
        F.floor(preceding_weight / total_weight * F.ceil(total_weight / target_bytes)),
    )
    shard_load = F.greatest(
        F.count("*") / files_per_group, F.sum("file_bytes") / GROUP_BYTES
    )
    shard_stats_df = sharded_df.groupBy(*DAY_KEY, "shard").agg(
        shard_load.alias("load"), F.count("*").alias("n")
    )
    # The window sorts one month at a time, with only one row per planned output file.
    month = F.trunc("window_day", "month")
    month_window = Window.partitionBy(month).orderBy("window_day", "route", "shard")
    group_index = F.floor(F.sum("load").over(month_window) - F.col("load"))
    group_id = F.format_string("%s-%06d", month.cast("string"), group_index).alias(
        "group"
    )
    groups_df = shard_stats_df.filter("n > 1").select(*DAY_KEY, "shard", group_id)
    return sharded_df.join(groups_df, [*DAY_KEY, "shard"])


def _merge(lines: DataFrame, expected: list, folder: Location) -> list[str]:
    shard_name = F.concat(F.lit(f"day-{unique_name()}-"), "shard")
    compacted_df = (
        lines.select(
            file_name(F.to_timestamp("window_day"), shard_name), "window_start", "line"
        )
        .repartition("file_name")
        .sortWithinPartitions("file_name", "window_start")
    )
    attempts = write_text_files(
        compacted_df, folder, label=F.unix_micros("window_start")
    )
    if _content_fingerprints(
        compute_daily_stats(_read_staged_lines(lines, folder, attempts)).collect()
    ) != _content_fingerprints(expected):
        raise RuntimeError(f"the merged files in {folder.uri} differ from the lake's")
    return attempts


def _read_staged_lines(
    lines: DataFrame, folder: Location, attempts: list[str]
) -> DataFrame:
    files = [
        (f"{attempt}/{name}", size, True)
        for attempt in attempts
        for name, size in (folder / attempt).files().items()
        if name.endswith(".jsonl")
    ]
    files_df = lines.sparkSession.createDataFrame(
        files, ["file_name", "file_bytes", "indexed"]
    )
    staged_df = read_lines(files_df, folder)
    lake_file_name = F.regexp_replace("file_name", "^[^/]*/", "")
    return with_indexed_window(
        with_window(staged_df.withColumn("file_name", lake_file_name))
    )


def _content_fingerprints(daily_stats: list) -> set[tuple]:
    return {
        tuple(row[name] for name in (*DAY_KEY, *_CHECK_COLUMNS)) for row in daily_stats
    }
