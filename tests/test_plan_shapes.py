"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from eventlake.operators.routing import has_only_unique_known_keys, route_messages
from eventlake.operators.validation import PAYLOAD
from eventlake.plans import maintenance, monitoring, validation
from eventlake.plans.defaults import LAST_REFRESH
from eventlake.schemas import ORDERS
from eventlake.session import spread
from eventlake.sources.exports import Exports
from eventlake.streaming.order_state import id_range_filter
from tests.support import action, make_bus_messages, create_df


@pytest.fixture
def plan_of(spark, shop, capsys):
    def explain_query(query):
        spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
        query(spark, shop).explain("formatted")
        return capsys.readouterr().out

    yield explain_query
    spark.conf.unset("spark.sql.debug.maxToStringFields")


@pytest.mark.parametrize(
    "query",
    [
        validation.event_times,
        validation.order_errors,
        monitoring.alert_low_throughput,
        monitoring.producer_quality,
        monitoring.lateness_profile,
        monitoring.schema_drift,
        maintenance.reconcile_lake_warehouse,
    ],
)
def test_messages_are_parsed_once_in_the_jvm(plan_of, query):
    plan = plan_of(query)
    # A message is reparsed only to preserve the original text of a number VARIANT can't represent.
    assert (
        plan.count("parseJson")
        - len(re.findall(r"parseJson\(regexp_replace\(_json", plan))
        == 1
    )
    assert "Python" not in plan


def test_payload_extracts_strings_and_key_check_includes_non_string_values(spark):
    # The messages are synthetic test data.
    messages = [action(user_agent=agent) for agent in ("Fox", None, 7)] + [
        action(unknown=1)
    ]
    routed_df = route_messages(
        create_df(spark, "bus_messages", make_bus_messages(messages))
    ).orderBy("message_id")
    actual = routed_df.selectExpr(
        f"{PAYLOAD}.user_agent", has_only_unique_known_keys()
    ).collect()
    assert actual == [(b"Fox", True), (None, True), (None, True), (None, False)]


@pytest.mark.parametrize(
    ("query", "time", "unread"),
    [
        (monitoring.alert_low_throughput, "publish_time", "ordering_key"),
        (maintenance.scan_orders_range, "order_date", "product_name"),
    ],
)
def test_time_filters_are_pushed_down_and_columns_are_pruned(
    plan_of, query, time, unread
):
    plan = plan_of(query)
    assert f"GreaterThanOrEqual({time}," in re.search("PushedFilters: .*", plan)[0]
    assert unread not in re.search("ReadSchema: .*", plan)[0]


@pytest.mark.parametrize("query", [monitoring.dlq_samples])
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        monitoring.alert_dlq_backlog,
        monitoring.ingestion_latency,
    ],
)
def test_plan_has_no_cross_join_or_single_partition_exchange(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition", plan_of(query)
    )


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, parallelism)
    assert spread(partitioned_df) is partitioned_df
    assert spread(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == parallelism


def test_batch_order_id_ranges_are_pushed_down_to_state_scan(spark, shop, plan_of):
    orders_df = Exports(spark, shop).table(ORDERS)
    batch_df = orders_df.filter("to_date(order_date) IN ('2026-02-03', '2026-03-30')")
    filtered_df = orders_df.filter(id_range_filter(batch_df))
    pushed_filters = re.search("PushedFilters: .*", plan_of(lambda *_: filtered_df))[0]
    assert "LessThanOrEqual(order_id," in pushed_filters
    assert (
        batch_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.count() < orders_df.count() / 4
    )
