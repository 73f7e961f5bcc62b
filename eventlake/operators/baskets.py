"""Compute exact co-occurrence counts for product pairs that share at least two baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import materialise

TILE_SIZE = 256


def find_frequent_pairs(
    order_lines: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return product_a, product_b, n_both, n_a and n_b from distinct (order_id, product_id) rows.

    Self-joining full baskets would be quadratic in the largest basket size. Instead, each product
    is removed from the largest basket that contains it. A pair still co-occurs in all its baskets
    except possibly the largest, which is checked with two lookup joins. As a result, the largest
    basket overall generates no pairs, the second largest generates only pairs that are in the
    result, and products bought only once are excluded.
    """
    basket_sizes = order_lines.groupBy("order_id").agg(F.count("*").alias("size"))
    products = materialise(
        order_lines.join(basket_sizes, "order_id")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n"),
            F.max(F.struct("size", "order_id"))["order_id"].alias("top"),
        )
        .filter("n > 1")
    )
    remaining_lines = order_lines.join(products, "product_id").filter("order_id != top")
    pairs = _count_cooccurrences(
        remaining_lines.select("order_id", "product_id"), tile_size
    )

    for side, other_side in ("ab", "ba"):
        product_stats = products.toDF(f"product_{side}", f"n_{side}", f"top_{side}")
        basket_lookup = order_lines.selectExpr(
            f"order_id AS top_{side}",
            f"product_id AS product_{other_side}",
            f"1 AS in_top_{side}",
        )
        pairs = pairs.join(product_stats, f"product_{side}")
        pairs = pairs.join(
            basket_lookup, [f"top_{side}", f"product_{other_side}"], "left"
        )
    n_both = "meetings + coalesce(in_top_a, in_top_b, 0) AS n_both"
    return pairs.selectExpr("product_a", "product_b", n_both, "n_a", "n_b").filter(
        "n_both > 1"
    )


def _count_cooccurrences(order_lines: DataFrame, tile_size: int) -> DataFrame:
    """Count co-occurrences per pair, splitting large baskets into tiles to avoid task skew."""
    tile_counts = order_lines.groupBy("order_id").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiled_lines = order_lines.join(tile_counts, "order_id")
    tile_id = F.expr("pmod(xxhash64(product_id), tiles)").alias("tile")
    tile_products = tiled_lines.groupBy("order_id", tile_id).agg(
        F.collect_list("product_id").alias("others")
    )
    replicated_lines = tiled_lines.selectExpr(
        "order_id",
        "product_id AS product_a",
        "explode(sequence(0L, tiles - 1)) AS tile",
    )
    # Use a sort-merge join: a broadcast join would process all of a basket's tiles in one task.
    return (
        replicated_lines.join(tile_products.hint("merge"), ["order_id", "tile"])
        .select("product_a", F.explode("others").alias("product_b"))
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("meetings"))
    )
