"""Compute the time ranges covered by new rows, to prune scans of large tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.times import to_micros

MAX_SPANS = 12


@dataclass(frozen=True)
class TimeSpans:
    """A small set of closed intervals, in microseconds since the epoch."""

    bounds: tuple[tuple[int, int], ...]

    @classmethod
    def covering(cls, df: DataFrame, time_col: str) -> "TimeSpans":
        """Build spans covering all ``time_col`` values, excluding the largest gaps between days.

        With a single span, one outlier dated 1970 would force a full table scan.
        """
        daily_bounds = df.groupBy(F.to_date(time_col)).agg(
            F.min(F.unix_micros(time_col)).alias("first"),
            F.max(F.unix_micros(time_col)).alias("last"),
        )
        return cls.over(sorted(daily_bounds.select("first", "last").collect()))

    @classmethod
    def over(cls, intervals: Sequence[tuple[int, int]]) -> "TimeSpans":
        """Merge sorted, disjoint intervals into spans, splitting at the largest gaps."""
        gap_indices = sorted(
            range(1, len(intervals)),
            key=lambda i: intervals[i - 1][1] - intervals[i][0],
        )
        splits = (
            [0, *sorted(gap_indices[: MAX_SPANS - 1]), len(intervals)]
            if intervals
            else []
        )
        return cls(
            tuple(
                (intervals[start][0], intervals[end - 1][1])
                for start, end in zip(splits, splits[1:])
            )
        )

    def widened(self, before: timedelta, after: timedelta = timedelta()) -> "TimeSpans":
        return TimeSpans(
            tuple(
                (start - to_micros(before), end + to_micros(after))
                for start, end in self.bounds
            )
        )

    def overlap(
        self, start_col: str, end_col: str, as_type: str = "timestamp"
    ) -> Column:
        """Return a pushdown-compatible predicate for ``[start_col, end_col]`` overlapping a span."""
        conditions = [
            f"`{end_col}` >= {as_type}(timestamp_micros({span_start}))"
            f" AND `{start_col}` <= {as_type}(timestamp_micros({span_end}))"
            for span_start, span_end in self.bounds
        ]
        return F.expr(" OR ".join(conditions) or "false")

    def hold(self, time_col: str, as_type: str = "timestamp") -> Column:
        """Return a predicate for ``time_col``, a timestamp or date, falling within a span."""
        return self.overlap(time_col, time_col, as_type)
