"""Running totals, percentiles and top-N rows for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import broadcast_if_small

# Histogram bin sizes for exact_percentiles: 2**14 values per cell and 2**22 cells per block.
_CELL_BITS = 14
_BLOCK_BITS = 22


def running_total(
    amount: Column | str, partition_by: Sequence, order_by: Sequence
) -> Column:
    """Return the running total including the current row. Use only for groups of bounded size."""
    window_spec = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(amount).over(window_spec)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_col: str,
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running total of ``amount_col`` per key, ordered by ``block_col``, then ``order_col``.

    Rows are sorted only within their block, then offset by the total of the preceding blocks. A key
    of any size can therefore be spread across as many tasks as it has blocks. Keys and blocks must
    not be null.
    """
    # The join implies this filter. Applying it to both sides lets them reuse the shuffles of ``df``.
    df = df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in (*keys, block_col))
    )
    block_totals = df.groupBy(*keys, block_col).agg(F.sum(amount_col).alias("_total"))
    offset = running_total("_total", keys, [block_col]) - F.col("_total")
    block_offsets = block_totals.select(*keys, block_col, offset.alias("_opening"))
    total = F.col("_opening") + running_total(
        amount_col, [*keys, block_col], [order_col]
    )
    return (
        df.join(block_offsets, [*keys, block_col])
        .withColumn(output_col, total)
        .drop("_opening")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1. Tasks shuffle only their local top ``n``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: dict[str, int]
) -> DataFrame:
    """Return the integer ``value_col`` at rank ``ceil(percent * n / 100)`` per key and percentile.

    To avoid sorting whole groups, a histogram locates the cell containing each target rank, and a
    second pass counts only the values in those cells. Keys and values must not be null.
    """

    def find_target_bins(counts: DataFrame) -> DataFrame:
        """Return the bin containing each target rank, and the rank within that bin."""
        preceding_count = running_total("count", [*keys, "percent"], ["cell"]) - F.col(
            "count"
        )
        local_ranks = counts.withColumn("rank", F.col("rank") - preceding_count)
        target_bins = local_ranks.filter(F.col("rank").between(1, F.col("count")))
        return target_bins.select(
            *keys, "percent", "rank", F.col("cell").alias("parent")
        )

    def drill_down(target_bins: DataFrame, counts: DataFrame, bits: int) -> DataFrame:
        children = counts.withColumn("parent", F.shiftright("cell", bits))
        return children.join(target_bins, [*keys, "parent"])

    values = df.select(*keys, F.col(value_col).alias("cell"))
    cells = values.groupBy(
        *keys, F.shiftright("cell", _CELL_BITS).alias("cell")
    ).count()
    blocks = (
        cells.groupBy(*keys, F.shiftright("cell", _BLOCK_BITS).alias("cell"))
        .agg(F.sum("count").alias("count"))
        .withColumn("n", F.sum("count").over(Window.partitionBy(*keys)))
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("rank", F.expr("greatest((percent * n + 99) div 100, 1)"))
    )
    target_cells = broadcast_if_small(
        find_target_bins(drill_down(find_target_bins(blocks), cells, _BLOCK_BITS))
    )
    candidates = drill_down(target_cells, values, _CELL_BITS).groupBy(
        *keys, "percent", "rank", "cell"
    )
    percentile_cols = [
        F.max(F.when(F.col("percent") == percent, F.col("parent"))).alias(name)
        for name, percent in percentiles.items()
    ]
    return find_target_bins(candidates.count()).groupBy(*keys).agg(*percentile_cols)
