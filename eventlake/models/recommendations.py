"""Recommend products with item-based collaborative filtering.

The affinity of two products is their exact number of shared buyers minus one, normalised by the
popularity of both. A candidate is scored by summing its affinities to the customer's purchases.

Bestsellers are bought by most customers and co-occur with most products, so exhaustive scoring
would take customers times products rows. Instead, the highest affinities are summed first. The
highest unread affinity of each purchase gives an upper bound on what a candidate can still gain,
and the remaining affinities are looked up only for candidates that can still reach the top N. If
the bound is too loose, another pass reads more neighbours. Rankings and scores match those of
exhaustive scoring.
"""

from collections.abc import Iterator
from datetime import datetime
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.times import timestamp_lit
from eventlake.operators.baskets import find_frequent_pairs
from eventlake.operators.ordering import top_n_per_key, with_running_total
from eventlake.session import materialise

PAGE_SIZE = 64

# Shrinkage added to each buyer count, to downweight chance co-occurrences of rare products.
_PRIOR_BUYERS = 50
# Every customer joins to the top-ranked bestsellers, so ranks up to this limit are broadcast.
_COMMON_RANK_LIMIT = 10_000
_RANKING_BUCKETS = 64
_POPULARITY_WEIGHT = 1e-3
# The number of pages read grows by this factor with each pass.
_DEPTH_GROWTH_FACTOR = 8
# Up to this depth, pages are shuffled by customer before being exploded, which is far more compact.
# Deeper passes handle large baskets, whose exploded rows are distributed across all tasks.
_PACKED_DEPTH = 8
_PAGES_PER_TASK = 25_000
# Lowers the pruning threshold by more than any error from rounding or summation order.
_SCORE_TOLERANCE = 1e-8


def recommend(
    orders: DataFrame,
    cutoff: datetime,
    suggestions: int = 10,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each customer's top unpurchased products, based on orders before ``cutoff``.

    Lists are padded with bestsellers, so a list is short only if the catalogue is too small.
    ``page_size`` is the initial number of neighbours read per purchase; it doesn't affect results.
    """
    customer_products = materialise(
        orders.filter(F.col("order_date") < timestamp_lit(cutoff))
        .select("customer_id", F.explode("items.product_id").alias("product_id"))
        .filter("product_id IS NOT NULL")
        .distinct()
    )
    catalogue = _build_catalogue(customer_products)
    purchases = materialise(
        customer_products.join(catalogue, "product_id").select("customer_id", "product")
    )
    scores_by_pass = _iter_candidate_scores(
        purchases, catalogue, suggestions, page_size
    )
    scores = (
        reduce(DataFrame.unionByName, scores_by_pass).join(
            catalogue.selectExpr("product AS neighbour", "product_id"), "neighbour"
        )
        # Round so that floating-point summation order can't break a tie.
        .withColumn("score", F.round("score", 10))
    )
    sort_order = [F.desc("score"), "product_id"]
    recommendations = top_n_per_key(
        scores, ["customer_id"], sort_order, suggestions, "rec_rank"
    )
    return recommendations.select("customer_id", "rec_rank", "product_id", "score")


def _build_catalogue(customer_products: DataFrame) -> DataFrame:
    """Return each product_id with its ``buyers`` count and its popularity rank as ``product``."""
    buyer_counts = customer_products.groupBy("product_id").agg(
        F.count("*").alias("buyers")
    )
    # Rank in hash buckets so long-tail products with equal buyer counts don't land in one task.
    bucketed = buyer_counts.selectExpr(
        "*",
        "1L AS one",
        f"struct(-buyers, pmod(hash(product_id), {_RANKING_BUCKETS})) AS tier",
    )
    ranked = with_running_total(bucketed, [], "tier", "product_id", "one", "product")
    return materialise(ranked.select("product", "product_id", "buyers"))


def _iter_candidate_scores(
    purchases: DataFrame, catalogue: DataFrame, suggestions: int, page_size: int
) -> Iterator[DataFrame]:
    """Yield the exact candidate scores of the customers resolved in each pass."""
    pages = _build_neighbour_pages(purchases, page_size)
    depth = 1
    parallelism = purchases.sparkSession.sparkContext.defaultParallelism
    while True:
        read_pages = pages.filter(F.col("page") < depth)
        unread_pages = pages.filter(F.col("page") >= depth)
        upper_bounds = pages.filter(F.col("page") == depth).selectExpr(
            "product", "strongest AS ceiling"
        )
        purchase_bounds = purchases.join(upper_bounds, "product", "left").fillna(
            0, "ceiling"
        )
        contributions = _ballots(
            purchase_bounds,
            read_pages,
            _get_bestseller_candidates(purchases, catalogue, suggestions),
        )
        if depth <= _PACKED_DEPTH:
            n_partitions = max(
                parallelism, ceil(depth * purchases.count() / _PAGES_PER_TASK)
            )
            contributions = contributions.repartition(n_partitions, "customer_id")
        candidates = materialise(
            _select_candidates(
                contributions, suggestions, _DEPTH_GROWTH_FACTOR * depth * page_size
            )
        )
        yield _complete_scores(
            candidates.filter("settled"),
            purchase_bounds.filter("ceiling > 0"),
            unread_pages,
        )
        unresolved = candidates.filter("NOT settled")
        if unresolved.isEmpty():
            return
        purchases = materialise(purchases.join(unresolved, "customer_id", "left_semi"))
        depth *= _DEPTH_GROWTH_FACTOR


def _build_neighbour_pages(purchases: DataFrame, page_size: int) -> DataFrame:
    """Split each product's ``neighbours`` into zero-indexed pages by descending affinity.

    ``affinities`` are the cosine similarities of the two buyer sets, with shrinkage.
    """
    pairs = find_frequent_pairs(purchases.toDF("order_id", "product_id"))
    affinities = pairs.selectExpr(
        "stack(2, product_a, product_b, product_b, product_a) AS (product, neighbour)",
        f"(n_both - 1) / sqrt(n_a + {_PRIOR_BUYERS}) / sqrt(n_b + {_PRIOR_BUYERS}) AS affinity",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY product ORDER BY affinity DESC, neighbour)"
    )
    return materialise(
        affinities.selectExpr("*", f"({rank_expr} - 1) div {page_size} AS page")
        .groupBy("product", "page")
        .agg(F.collect_list(F.struct("neighbour", "affinity")).alias("rules"))
        .selectExpr(
            "product",
            "page",
            "rules.neighbour AS neighbours",
            "rules.affinity AS affinities",
            "array_max(rules.affinity) AS strongest",
        )
    )


def _get_bestseller_candidates(
    purchases: DataFrame, catalogue: DataFrame, suggestions: int
) -> DataFrame:
    """Return enough bestsellers to fill each customer's list after excluding their purchases."""
    purchase_counts = purchases.groupBy("customer_id").agg(
        F.count("*").alias("n_bought")
    )
    ranks_expr = f"explode(sequence(1L, n_bought + {suggestions})) AS product"
    customer_ranks = purchase_counts.selectExpr("customer_id", ranks_expr)
    is_common = F.col("product") <= _COMMON_RANK_LIMIT
    common = customer_ranks.join(F.broadcast(catalogue.filter(is_common)), "product")
    bestsellers = common.union(
        customer_ranks.filter(~is_common).join(catalogue, "product")
    )
    score = _POPULARITY_WEIGHT * F.expr("buyers / (buyers + 1)")
    return bestsellers.select("customer_id", "product", score.alias("score"))


def _ballots(
    purchase_bounds: DataFrame, pages: DataFrame, bestsellers: DataFrame
) -> DataFrame:
    """Union score contributions from ``pages`` and bestsellers with a zero marker per purchase.

    A purchase's ``ceiling`` is its highest affinity not included in ``pages``.
    """
    neighbour_scores = purchase_bounds.join(pages, "product").drop(
        "product", "page", "strongest"
    )
    base_cols = "customer_id", "array(product) AS neighbours"
    popularity_scores = bestsellers.selectExpr(
        *base_cols, "array(score) AS affinities", "0D AS ceiling"
    )
    purchase_markers = purchase_bounds.selectExpr(
        *base_cols, "array(0D) AS affinities", "ceiling AS own_ceiling"
    )
    return neighbour_scores.unionByName(popularity_scores).unionByName(
        purchase_markers, allowMissingColumns=True
    )


def _select_candidates(
    contributions: DataFrame, suggestions: int, max_candidates: int
) -> DataFrame:
    """Return unpurchased products that can still reach a customer's top N, with partial scores.

    A customer is resolved (``settled``) if all their affinities have been read, or if no unscored
    product can reach the top N and at most ``max_candidates`` remain. Each unresolved customer
    gets a single row with ``settled`` set to false.
    """
    partial_scores = (
        contributions.selectExpr(
            "*", "inline(arrays_zip(neighbours, affinities)) AS (neighbour, vote)"
        )
        .groupBy("customer_id", "neighbour")
        .agg(
            F.sum("vote").alias("score"),
            F.sum("ceiling").alias("spent"),
            F.max("own_ceiling").alias("own_ceiling"),
        )
    )
    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("score"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_unpurchased = F.col("own_ceiling").isNull()
    nth_score = F.nth_value(
        F.when(is_unpurchased, F.col("score")), suggestions, ignoreNulls=True
    )
    bounds = {
        "to_beat": F.zeroifnull(nth_score.over(full_window)) * (1 - _SCORE_TOLERANCE)
        - _SCORE_TOLERANCE,
        "uncast": F.sum("own_ceiling").over(full_window),
    }
    within_limit = F.count("*").over(full_window) <= max_candidates
    is_resolved = F.expr("uncast = 0") | (F.expr("uncast < to_beat") & within_limit)
    return (
        partial_scores.withColumns(bounds)
        .filter(is_unpurchased & F.expr("score + uncast - spent >= to_beat"))
        .withColumns(
            {"settled": is_resolved, "place": F.row_number().over(rank_window)}
        )
        .filter("settled OR place = 1")
        .select("customer_id", "neighbour", "score", "settled")
    )


def _complete_scores(
    candidates: DataFrame, purchase_bounds: DataFrame, unread_pages: DataFrame
) -> DataFrame:
    """Add the affinities in ``unread_pages`` to the partial scores of ``candidates``."""
    affinities = unread_pages.selectExpr(
        "product", "inline(arrays_zip(neighbours, affinities)) AS (neighbour, score)"
    )
    lookup_pairs = candidates.drop("score").join(purchase_bounds, "customer_id")
    # Force a sort-merge join: pages may look small enough to broadcast but explode to far more data.
    remaining_scores = lookup_pairs.join(
        affinities.hint("merge"), ["product", "neighbour"]
    )
    columns = "customer_id", "neighbour", "score"
    contributions = candidates.select(*columns).union(remaining_scores.select(*columns))
    return contributions.groupBy("customer_id", "neighbour").agg(
        F.sum("score").alias("score")
    )
