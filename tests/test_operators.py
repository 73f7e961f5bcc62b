"""Test skew-handling operators against brute-force results on small, skewed inputs."""

import random
from collections import Counter
from itertools import accumulate, combinations

import pytest

from eventlake import session
from eventlake.operators.baskets import find_frequent_pairs
from eventlake.operators.components import find_connected_components
from eventlake.operators.ordering import exact_percentiles, with_running_total
from eventlake.operators.spans import MAX_SPANS, TimeSpans
from tests.support import values


@pytest.mark.parametrize("broadcast_limit", [0, 1000], ids=["shuffled", "broadcast"])
def test_percentiles_are_exact_at_any_magnitude(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(3)
    groups = {
        "single": [5],
        "tied": [7] * 90 + [-1] * 10,
        "dense": [rng.randrange(-20_000, 20_000) for _ in range(3000)],
        "wide": [
            rng.choice([-1, 1]) * rng.getrandbits(rng.randrange(63)) for _ in range(999)
        ],
    }
    percentiles = {"least": 0, "p10": 10, "p50": 50, "p99": 99, "greatest": 100}
    rows = [(key, value) for key, group in groups.items() for value in group]
    result_df = exact_percentiles(
        spark.createDataFrame(rows, "k string, v long"), ["k"], "v", percentiles
    )
    assert values(result_df, "k", *percentiles) == sorted(
        (
            key,
            *[
                sorted(group)[max(-(-p * len(group) // 100), 1) - 1]
                for p in percentiles.values()
            ],
        )
        for key, group in groups.items()
    )


def test_running_totals_carry_over_between_blocks(spark):
    amounts = [random.Random(n).randrange(-9, 9) for n in range(200)]
    rows = [
        (key, n // 7, n, amount) for key in "ab" for n, amount in enumerate(amounts)
    ]
    input_df = spark.createDataFrame(rows, "key string, block int, n int, amount long")
    totals_df = with_running_total(input_df, ["key"], "block", "n", "amount", "total")
    expected = [
        (key, n, total) for key in "ab" for n, total in enumerate(accumulate(amounts))
    ]
    assert values(totals_df, "key", "n", "total") == expected


def create_order_items_df(spark, baskets):
    rows = [
        (f"o{n}", f"p{product}")
        for n, basket in enumerate(baskets)
        for product in basket
    ]
    return spark.createDataFrame(rows, "order_id string, product_id string")


def test_frequent_pairs_match_brute_force(spark):
    rng = random.Random(5)
    baskets = [rng.sample(range(60), size) for size in [55, 40, 40, *[1, 2, 3, 5] * 20]]
    sorted_baskets = [sorted(f"p{product}" for product in basket) for basket in baskets]
    pair_counts = Counter(
        pair for basket in sorted_baskets for pair in combinations(basket, 2)
    )
    result_df = find_frequent_pairs(create_order_items_df(spark, baskets), tile_size=4)
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )
    assert values(result_df, "product_a", "product_b", "n_both") == expected


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    result_df = find_frequent_pairs(
        create_order_items_df(spark, [range(100_000), [1, 2], [3]])
    )
    assert values(result_df, "product_a", "product_b", "n_both") == [("p1", "p2", 2)]


def test_connected_components_handle_long_chains_and_large_hubs(spark):
    nodes = random.Random(7).sample(range(900), 900)
    chain = nodes[:300]
    star = nodes[300:890]
    cycle = nodes[890:]
    edges = [*zip(chain, chain[1:]), *[(max(star), node) for node in star]]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2
    result_df = find_connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert values(result_df, "node", "root") == sorted(expected)


def test_time_spans_cover_all_rows_and_exclude_large_gaps(spark):
    def create_timestamps_df(days):
        return spark.sql(
            f"SELECT timestamp_seconds(86400L * col) AS t FROM explode(array({days}))"
        )

    df = create_timestamps_df(
        ", ".join(map(str, [-1, *range(20_000, 20_060, 2), 30_000]))
    )
    spans = TimeSpans.covering(df, "t")
    assert len(spans.bounds) == MAX_SPANS
    assert df.filter(~spans.hold("t")).isEmpty()
    assert create_timestamps_df("0, 19999, 25000").filter(spans.hold("t")).isEmpty()
    assert df.filter(TimeSpans.covering(df.limit(0), "t").hold("t")).isEmpty()
