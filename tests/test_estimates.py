"""Compare estimates with exact results, including on inputs that exceed sketch capacity."""

import json
import math

import pytest
from pyspark.sql import functions as F

from eventlake.monitoring.feed import find_hot_keys, publication_delays
from eventlake.plans import live, monitoring
from tests.support import PUBLISH_TIME, action, to_records, run_named_query, values


def assert_close_counts(estimated, exact, key_cols, approx_cols):
    """Assert that ``approx_cols`` are within 5% or 2, whichever is larger, and others are equal."""
    estimated, exact = (
        {tuple(row[name] for name in key_cols): row for row in to_records(rows)}
        for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    for group, row in exact.items():
        for name, value in row.items():
            expected = (
                pytest.approx(value, abs=max(2, value / 20))
                if name in approx_cols
                else value
            )
            assert estimated[group][name] == expected


def assert_hot_keys(hot_keys, counts):
    total, hot_keys = sum(counts.values()), {row[0]: row for row in hot_keys.collect()}
    assert {
        key for key, count in counts.items() if count >= total / 200
    } <= hot_keys.keys()
    for key, row in hot_keys.items():
        assert counts[key] >= total / 400 and row.total_rows == total
        assert abs(row.est_rows - counts[key]) <= math.ceil(total / 400)


def assert_percentiles_within_tolerance(row, delays):
    n = len(delays)
    assert (row["n_events"], row["min_us"], row["max_us"]) == (n, delays[0], delays[-1])
    for percent in (50, 95, 99):
        low = math.floor((percent - 0.5) * n / 100)
        high = math.ceil((percent + 0.5) * n / 100)
        assert delays[max(low, 1) - 1] <= row[f"p{percent}_us"] <= delays[high - 1]


def test_hot_keys(spark, data_dir):
    exact = to_records(run_named_query(data_dir, "exact_key_counts"))
    counts = {row["ordering_key"]: row["n_rows"] for row in exact}
    assert_hot_keys(monitoring.approx_hot_keys(spark, data_dir), counts)


def test_delay_percentiles(spark, data_dir):
    exact = to_records(run_named_query(data_dir, "sorted_publication_delays"))
    delays = {(row["route"], row["publish_hour"]): row["delays"] for row in exact}
    estimated = to_records(live.approx_latency_percentiles(spark, data_dir))
    assert len(estimated) == len(delays)
    for row in estimated:
        assert_percentiles_within_tolerance(
            row, delays[row["route"], row["publish_hour"]]
        )


def test_hot_keys_with_high_cardinality(spark):
    counts = {"kiosk": 130_000, "": 2000, "lukewarm": 999}
    keys = [key for key, count in counts.items() for _ in range(count)]
    frequent_df = spark.createDataFrame(zip(keys), "ordering_key string")
    rare_df = spark.range(400_000 - len(keys)).selectExpr("string(id)")
    messages = frequent_df.union(rare_df).repartition(16)
    assert_hot_keys(
        find_hot_keys(messages),
        dict(messages.groupBy("ordering_key").count().collect()),
    )


def test_delay_percentiles_for_high_volume_hour(spark):
    payload = json.dumps(action(timestamp=PUBLISH_TIME.isoformat())).encode()
    publish_time = F.timestamp_micros(F.unix_micros(F.lit(PUBLISH_TIME)) + F.col("id"))
    messages = spark.range(60_000).withColumns(
        {"publish_time": publish_time, "data": F.lit(payload)}
    )
    (row,) = to_records(publication_delays(messages))
    assert_percentiles_within_tolerance(row, range(60_000))
