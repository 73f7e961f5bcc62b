"""Data lake sink: stores every valid event in full as JSON Lines, by event type and fixed window.

Files are named ``output/TYPE/YYYY-MM-DD/data-YYYYMMDDThhmm-SHARD.jsonl`` after the UTC start of
their window. If the window isn't minute-aligned, SHARD is prefixed with the seconds, e.g. ``s30-``.
Compacted files use midnight in their name and have an index that maps lines to windows. Files that
other writers place directly under ``output/TYPE`` are also read.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import json_values as J
from eventlake.functions.times import (
    MINUTE,
    to_utc,
    timestamp_lit,
    format_iso_time,
    window_start,
)
from eventlake.operators.routing import (
    with_pushdown_barrier,
    has_only_unique_known_keys,
    is_valid,
    case_by_kind,
)
from eventlake.operators.validation import PAYLOAD
from eventlake.schemas import INGESTION_TIME, KINDS, ROUTES, EventKind
from eventlake.session import configure
from eventlake.sinks.loads import append_idempotent
from eventlake.sinks.text_files import write_text_files
from eventlake.sources.lines import list_files, read_lines
from eventlake.storage import Location

# Lineage fields added to every line, mapped to their SQL expressions.
LINEAGE = {
    INGESTION_TIME: format_iso_time(INGESTION_TIME),
    "_event_type": "route",
    "_processing_timestamp": format_iso_time("current_timestamp()"),
}
FOLDERS = tuple(f"output/{route}" for route in ROUTES)

# Matches a single-line JSON object with no Unicode escapes and no whitespace before a colon.
_PASSTHROUGH_JSON_PATTERN = r"^\{(?:[^\r\n\\:]++|(?<![ \t]):|\\[^u])*+\z"

# A time zone offset can shift the last hours of year 9999 into year 10000.
_FILE_NAME_PATTERN = (
    rf"^output/({'|'.join(ROUTES)})/(?:\+?\d+-\d\d-\d\d/)?data-"
    r"(\d{4}|\+10000)(\d\d)(\d\d)T(\d\d)(\d\d)-(?:s([0-5]\d)-)?[^/]*\.jsonl\z"
)


def to_lake_line() -> Column:
    """Serialise a routed, timestamped event as a JSON line with its lineage and full payload.

    Most payloads pass through unchanged. Those with line breaks, escapes, or keys that may be
    duplicated or collide with lineage fields are re-serialised, which costs as much as parsing.
    Payloads that could only be parsed after truncation keep their text, including duplicate keys.
    """
    passthrough_checks = [
        f"{J.DATA_TEXT_SQL} RLIKE r'{_PASSTHROUGH_JSON_PATTERN}'",
        f"{PAYLOAD}.{INGESTION_TIME} IS NULL",
        has_only_unique_known_keys(),
    ]
    payload = f"if({' AND '.join(passthrough_checks)}, {J.DATA_TEXT_SQL}, {J.to_compact_json(without=LINEAGE)})"
    members = [
        f"""concat('"{name}":"', {value}, '"')""" for name, value in LINEAGE.items()
    ]
    lineage = f"concat_ws(',', {', '.join(members)})"
    fallback = J.append_members(J.to_json_line(), f"concat(',', {lineage})")
    line = f"if({J.TRUNCATED_COL}, {fallback}, concat('{{', {lineage}, ',', substr({payload}, 2)))"
    return F.when(is_valid(), F.expr(line)).alias("line")


def file_name(start: Column, shard: Column) -> Column:
    """Build the file path from the ``route`` column, the window ``start`` and the ``shard``."""
    minute = F.date_format(start, "yyyyMMdd'T'HHmm")
    seconds = F.when(F.second(start) > 0, F.date_format(start, "'s'ss"))
    stem = F.concat_ws("-", F.lit("data"), minute, seconds, shard)
    path = F.concat_ws(
        "/", F.lit("output"), "route", F.date_format(start, "yyyy-MM-dd"), stem
    )
    return F.concat(path, F.lit(".jsonl")).alias("file_name")


def with_window(df: DataFrame) -> DataFrame:
    """Parse ``route`` and ``window_start`` from ``file_name``, dropping rows that don't match."""
    route = F.split_part("file_name", F.lit("/"), F.lit(2))
    # A non-matching name yields empty capture groups, so the timestamp casts to null.
    start = F.regexp_replace(
        "file_name", f"{_FILE_NAME_PATTERN}|(?s).+", "$2-$3-$4 $5:$6:$7"
    )
    start = F.rtrim(start, F.lit(":")).try_cast("timestamp")
    parsed_df = df.withColumns({"route": route, "window_start": start})
    return with_pushdown_barrier(parsed_df, "window_start").filter(
        "window_start IS NOT NULL"
    )


def with_indexed_window(lines_df: DataFrame) -> DataFrame:
    """Override the file name's ``window_start`` with the value from the index, where present."""
    resolved_start = F.coalesce(F.timestamp_micros("label"), "window_start")
    return lines_df.withColumn("window_start", resolved_start).drop("label")


def to_daily_layout(packed_df: DataFrame) -> DataFrame:
    """Map file names from another writer's one-minute lake to this layout; drop other files."""
    minute = window_start("window_start", MINUTE)
    shard = F.md5("file_name")
    return with_window(packed_df).select(file_name(minute, shard), "line_no", "line")


def with_extra_fields(df: DataFrame, kinds: Sequence[EventKind] = KINDS) -> DataFrame:
    """Add ``extra_fields``: a line's sorted keys, excluding lineage and its route's table columns.

    The column is null if the line isn't exactly one JSON object.
    """
    keys_sql = f"map_keys({J.get_path(as_type='map<string, binary>')})"
    payload_keys = F.expr(
        f"transform({keys_sql}, name -> {J.restore_long_string('name')})"
    )
    known_keys = case_by_kind(
        lambda kind: f"array({J.listed([*kind.schema.names, *LINEAGE])})"
    )
    extra_keys = F.sort_array(F.array_except(payload_keys, known_keys)).alias(
        "extra_fields"
    )
    return J.parse_json(df.selectExpr("*", "binary(line) AS data")).select(
        *df.columns, extra_keys
    )


@dataclass(frozen=True)
class Lake:
    """A data lake stored under ``root``. ``window`` is the window duration used for appends."""

    spark: SparkSession
    root: Location
    window: timedelta = MINUTE

    def __post_init__(self) -> None:
        if self.window <= timedelta() or self.window.microseconds:
            raise ValueError(
                "the lake's window must be a positive, whole number of seconds"
            )

    def append(self, events_df: DataFrame, load_id: str) -> None:
        """Append each valid event's ``line`` to its event-time window, regardless of lateness."""
        start = window_start("event_time", self.window).alias("start")
        shard = F.concat_ws("-", F.lit(load_id), F.spark_partition_id())
        # Rebalance so that small windows get one file and large ones are split into shards.
        lines_df = (
            events_df.filter(is_valid())
            .select("route", start, "line")
            .hint("rebalance", "route", "start")
            .sortWithinPartitions("start", "route")
            .select(file_name(F.col("start"), shard), "line")
        )
        append_idempotent(
            self.spark,
            self.root,
            load_id,
            lambda folder: write_text_files(lines_df, folder),
        )

    def files(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """List files that may contain windows in ``[start, end)``, pruning other day folders."""
        folders = list(FOLDERS)
        for folder in FOLDERS:
            days = (self.root / folder).folders()
            folders += [
                f"{folder}/{day}" for day in days if _day_may_overlap(day, start, end)
            ]
        df = with_window(list_files(configure(self.spark), self.root, folders))
        if start is not None:
            is_compacted_start_day = F.col("indexed") & (
                F.to_date("window_start") == to_utc(start).date()
            )
            df = df.filter(
                (F.col("window_start") >= timestamp_lit(start)) | is_compacted_start_day
            )
        return (
            df if end is None else df.filter(F.col("window_start") < timestamp_lit(end))
        )

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read lines whose ``window_start`` is in ``[start, end)``, with file name and route."""
        df = with_indexed_window(read_lines(self.files(start, end), self.root))
        if start is not None:
            df = df.filter(F.col("window_start") >= timestamp_lit(start))
        return (
            df if end is None else df.filter(F.col("window_start") < timestamp_lit(end))
        )


def _day_may_overlap(day: str, start: datetime | None, end: datetime | None) -> bool:
    # ISO dates sort lexicographically, except for the longer ones with years beyond 9999.
    first, last = (bound and to_utc(bound).date().isoformat() for bound in (start, end))
    is_extended_year = len(day) > len("YYYY-MM-DD")
    return (not first or is_extended_year or day >= first) and (
        not last or not is_extended_year and day <= last
    )
