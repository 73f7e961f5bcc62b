"""Tests for the models: output shape, accuracy on held-out data, and no future data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.functions.times import DAY, HOUR, WEEK
from eventlake.models import recommendations
from eventlake.models.anomalies import score_hours
from eventlake.models.forecasts import forecast_sales
from eventlake.models.propensity import order_propensity
from eventlake.models.recommendations import recommend
from eventlake.models.segments import ACTIVITY_COUNT_COLUMNS
from eventlake.plans import models
from eventlake.plans.defaults import FORECAST_CUTOFF, RECOMMENDATION_CUTOFF
from eventlake.plans.statements import load_statement
from eventlake.schemas import ACTIVITY, INVENTORY, ORDERS
from eventlake.sources.exports import Exports
from tests.support import (
    action,
    assert_same_rows,
    create_df,
    make_item,
    movement,
    order,
    to_records,
    sql,
    run_named_query,
    utc,
    values,
)


def read_baskets(data_dir, comparison_op):
    date_filter = f"order_date {comparison_op} '{RECOMMENDATION_CUTOFF}'"
    baskets = defaultdict(set)
    for row in to_records(
        sql(data_dir, f"FROM ({load_statement('order_items')}) WHERE {date_filter}")
    ):
        baskets[row["customer_id"]].add(row["product_id"])
    return baskets


def collect_recommendations(spark, data_dir):
    recs_df = models.recommend_products(spark, data_dir)
    recs_by_customer = defaultdict(list)
    for customer, *recommendation in values(
        recs_df, "customer_id", "rec_rank", "product_id", "score"
    ):
        recs_by_customer[customer].append(recommendation)
    return {customer: list(zip(*rows)) for customer, rows in recs_by_customer.items()}


def test_recommends_up_to_ten_unpurchased_products_per_customer(spark, data_dir):
    baskets = read_baskets(data_dir, "<")
    recs_by_customer = collect_recommendations(spark, data_dir)
    catalogue = set().union(*baskets.values())
    assert recs_by_customer.keys() == {
        customer for customer in baskets if baskets[customer] != catalogue
    }
    for customer, (ranks, products, scores) in recs_by_customer.items():
        unpurchased = catalogue - baskets[customer]
        assert set(products) <= unpurchased and len(set(products)) == min(
            10, len(unpurchased)
        )
        assert list(ranks) == list(range(1, len(products) + 1))
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )


def test_recommendations_outperform_bestseller_baseline(spark, large_shop):
    train_baskets = read_baskets(large_shop, "<")
    holdout_baskets = read_baskets(large_shop, ">=")
    buyer_counts = Counter(
        product for basket in train_baskets.values() for product in basket
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, (_, products, _) in collect_recommendations(
        spark, large_shop
    ).items():
        baseline = [
            product for product in bestsellers if product not in train_baskets[customer]
        ][:10]
        hits += not holdout_baskets[customer].isdisjoint(products)
        baseline_hits += not holdout_baskets[customer].isdisjoint(baseline)
    assert hits >= 1.5 * baseline_hits > 0


def test_forecast_covers_one_week_per_recently_sold_product(spark, data_dir):
    forecast_df = models.forecast_product_sales(spark, data_dir)
    assert_same_rows(
        forecast_df.drop("forecast_units"),
        run_named_query(data_dir, "products_to_forecast"),
    )
    assert all(0 <= units < np.inf for units in values(forecast_df, "forecast_units"))


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_shop):
    units_sold = Counter()
    for row in to_records(run_named_query(large_shop, "daily_units_sold")):
        units_sold[row["product_id"], row["day"]] = row["units"]
    squared_error = baseline_squared_error = 0
    for row in to_records(models.forecast_product_sales(spark, large_shop)):
        product = row["product_id"]
        day = row["forecast_day"]
        squared_error += (units_sold[product, day] - row["forecast_units"]) ** 2
        baseline_squared_error += (
            units_sold[product, day] - units_sold[product, day - 7]
        ) ** 2
    assert 0 < squared_error <= 0.85 * baseline_squared_error


def test_propensity_returns_probability_for_each_known_user(spark, data_dir):
    scored_df = models.predict_next_order(spark, data_dir)
    assert_same_rows(
        scored_df.drop("probability"), run_named_query(data_dir, "known_users")
    )
    assert all(0 <= prob <= 1 for prob in values(scored_df, "probability"))


def test_propensity_ranks_future_buyers_higher(spark, large_shop):
    holdout_filter = (
        f"order_date >= '{FORECAST_CUTOFF}' AND order_date < '{FORECAST_CUTOFF + WEEK}'"
    )
    buyers = set(
        sql(large_shop, f"FROM order_events WHERE {holdout_filter}")[
            "customer_id"
        ].to_pylist()
    )
    probabilities = dict(
        values(models.predict_next_order(spark, large_shop), "user_id", "probability")
    )
    pairwise_diffs = np.subtract.outer(
        [prob for user, prob in probabilities.items() if user in buyers],
        [prob for user, prob in probabilities.items() if user not in buyers],
    )
    roc_auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert roc_auc >= 0.65


def test_identical_profiles_share_a_segment(spark, data_dir):
    users_df = models.segment_users(spark, data_dir)
    assert_same_rows(
        users_df.drop("segment"), run_named_query(data_dir, "activity_profiles")
    )
    assert len(set(values(users_df, *ACTIVITY_COUNT_COLUMNS, "segment"))) == len(
        set(values(users_df, *ACTIVITY_COUNT_COLUMNS))
    )
    assert set(values(users_df, "segment")) <= set(range(5))


def test_segments_have_lower_inertia_than_activity_quintiles(spark, large_shop):
    users_pdf = (
        models.segment_users(spark, large_shop).orderBy("user_id").toArrow().to_pandas()
    )
    features = np.log1p(users_pdf[list(ACTIVITY_COUNT_COLUMNS)].to_numpy())
    segments = users_pdf["segment"].to_numpy()
    quintiles = (
        features.sum(axis=1).argsort(kind="stable").argsort() * 5 // len(features)
    )

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_inertia(labels):
        return compute_squared_distances(labels)[np.arange(len(features)), labels].sum()

    assert set(segments) == set(range(5))
    assert (
        compute_squared_distances(segments).argmin(axis=1) == segments
    ).mean() >= 0.98
    assert compute_inertia(segments) < compute_inertia(quintiles)


@pytest.mark.parametrize(
    ("model", "kinds"),
    [
        (recommend, [ORDERS]),
        (forecast_sales, [INVENTORY]),
        (order_propensity, [ACTIVITY, ORDERS]),
    ],
)
def test_models_ignore_rows_after_cutoff(spark, shop, model, kinds):
    full_dfs = [Exports(spark, shop).table(kind) for kind in kinds]
    pre_cutoff_dfs = [
        df.where(F.col(k.time_field) < FORECAST_CUTOFF)
        for df, k in zip(full_dfs, kinds)
    ]
    assert_same_rows(
        model(*full_dfs, FORECAST_CUTOFF), model(*pre_cutoff_dfs, FORECAST_CUTOFF)
    )


NOW = utc("2026-03-28")


def usual_count(route, hour):
    day_count, night_count = {"error": (30, 1), "order": (60, 13), "inventory": (9, 6)}[
        route
    ]
    return (day_count if 8 <= hour.hour < 22 else night_count) * (
        2 if hour.weekday() == 5 else 1
    )


def score_synthetic_traffic(spark, count_fn, days=21):
    rows = [
        (route, hour + timedelta(hours=n / count))
        for route in ("error", "order", "inventory")
        for hour in (NOW + offset * HOUR for offset in range(-days * 24, 24))
        for count in [count_fn(route, hour)]
        for n in range(count)
    ]
    return score_hours(
        spark.createDataFrame(rows, "route string, time timestamp"), NOW, NOW + DAY
    )


def test_deviations_from_weekly_seasonality_are_flagged(spark):
    injected_counts = {("error", NOW + 4 * HOUR): 40, ("order", NOW + 19 * HOUR): 24}
    scored_df = score_synthetic_traffic(
        spark, lambda *key: injected_counts.get(key, usual_count(*key))
    )
    anomalies_df = scored_df.where("anomaly IS NOT NULL")
    assert values(
        anomalies_df, "route", "hour", "anomaly", "missed_by_fixed_alerts"
    ) == [
        ("error", NOW + 4 * HOUR, "spike", True),
        ("order", NOW + 19 * HOUR, "drop", True),
    ]


def make_scaled_count_fn(factors):
    def get_scaled_count(route, hour):
        return int(
            usual_count(route, hour) * (factors.get(route, 1) if hour >= NOW else 1)
        )

    return get_scaled_count


def test_all_day_incident_is_flagged_without_shifting_baseline(spark):
    scored_df = score_synthetic_traffic(
        spark, make_scaled_count_fn({"error": 30, "order": 1 / 8, "inventory": 0})
    )
    anomaly_counts = Counter(
        values(scored_df.where("anomaly IS NOT NULL"), "route", "anomaly")
    )
    assert anomaly_counts == {
        ("error", "spike"): 24,
        ("order", "drop"): 24,
        ("inventory", "drop"): 24,
    }
    baseline_columns = ("route", "hour", "expected_events")
    assert values(scored_df, *baseline_columns) == values(
        score_synthetic_traffic(spark, usual_count), *baseline_columns
    )


def test_small_sustained_shift_is_flagged(spark):
    anomalies_df = score_synthetic_traffic(
        spark, make_scaled_count_fn({"order": 0.8})
    ).where("anomaly IS NOT NULL")
    assert set(values(anomalies_df, "route", "anomaly", "lasting")) == {
        ("order", "drop", True)
    }
    assert all(abs(score) < 3.5 for score in values(anomalies_df, "score"))


def test_traffic_baseline_uses_full_history(spark):
    scored_df = score_synthetic_traffic(
        spark, lambda _, hour: 1 + (hour < NOW - 60 * DAY), days=140
    )
    today_df = scored_df.where((F.col("hour") >= NOW) & (F.col("route") == "order"))
    assert set(values(today_df, "expected_events")) == {2}


def test_forecast_includes_old_and_large_sales(spark):
    def forecast_total_units(*sales):
        rows = [
            movement(
                inventory_id=f"m{n}",
                quantity_change=-units,
                timestamp=FORECAST_CUTOFF - age,
            )
            for n, (age, units) in enumerate([(DAY, 1)] * 300 + [*sales])
        ]
        forecast_df = forecast_sales(
            create_df(spark, "inventory_logs", rows), FORECAST_CUTOFF
        )
        return sum(values(forecast_df, "forecast_units"))

    assert forecast_total_units((71 * DAY, 2)) > forecast_total_units((71 * DAY, 1))
    assert forecast_total_units((DAY, 500)) > forecast_total_units((DAY, 400))


def test_propensity_uses_full_history(spark):
    users = [f"u{n}" for n in range(40)]
    activity = [
        action(user_id=user, timestamp=FORECAST_CUTOFF - 300 * DAY) for user in users
    ]
    order_ages = [(user, 200) for user in users[:20]] + [
        (user, 3) for user in users[1:20]
    ]
    orders = [
        order(
            order_id=f"{user}-{age}",
            customer_id=user,
            order_date=FORECAST_CUTOFF - age * DAY,
        )
        for user, age in order_ages
    ]
    input_dfs = create_df(spark, "user_activity", activity), create_df(
        spark, "order_events", orders
    )
    scored_df = order_propensity(*input_dfs, FORECAST_CUTOFF, training_weeks=1)
    probabilities = dict(values(scored_df, "user_id", "probability"))
    assert probabilities["u0"] > 0.5 > probabilities["u39"]


def test_recommends_co_purchased_products_regardless_of_basket_size(spark):
    basket = [f"p{n:02d}" for n in range(60)]
    baskets = {"a": basket, "b": basket, "c": basket[:1]} | {
        f"x{n}": ["other"] for n in range(9)
    }
    rows = [
        order(
            customer_id=customer,
            order_date=NOW,
            items=[make_item(product_id=p) for p in products],
        )
        for customer, products in baskets.items()
    ]
    recs_df = recommend(
        create_df(spark, "order_events", rows), NOW + DAY, suggestions=59
    )
    assert values(recs_df.where("customer_id = 'c'"), "product_id") == basket[1:]


def create_orders_df(spark, baskets):
    rows = [
        order(
            customer_id=customer,
            order_date=NOW,
            items=[make_item(product_id=p) for p in products],
        )
        for customer, products in baskets.items()
    ]
    return create_df(spark, "order_events", rows)


def brute_force_recommendations(spark, baskets):
    buyer_counts = Counter(product for basket in baskets.values() for product in basket)
    cooccurrences = Counter(
        (a, b) for basket in baskets.values() for a in basket for b in basket
    )
    buyer_counts_df = spark.createDataFrame(
        [*buyer_counts.items()], "product string, n long"
    )
    ranked_df = buyer_counts_df.orderBy(
        F.desc("n"), F.expr("pmod(hash(product), 64)"), "product"
    )
    bestsellers = [row.product for row in ranked_df.collect()]
    for customer, basket in sorted(baskets.items()):
        fallback_products = bestsellers[: len(basket) + 10]
        scores = Counter(
            {
                p: 1e-3 * buyer_counts[p] / (buyer_counts[p] + 1)
                for p in fallback_products
            }
        )
        for a, b in (
            (a, b) for a in basket for b in buyer_counts if cooccurrences[a, b] > 1
        ):
            scores[b] += (cooccurrences[a, b] - 1) / (
                (buyer_counts[a] + 50) * (buyer_counts[b] + 50)
            ) ** 0.5
        candidates = sorted(
            (-round(score, 10), p) for p, score in scores.items() if p not in basket
        )
        yield from (
            (customer, rank, p, -score)
            for rank, (score, p) in enumerate(candidates[:10], 1)
        )


def test_recommendations_match_brute_force(spark):
    rng = np.random.default_rng(1)
    baskets = {
        f"c{n}": {f"p{p % 150}" for p in rng.zipf(1.2, 1 + n % 12)} for n in range(400)
    }
    baskets |= {name: {f"p{p}" for p in range(3, 100)} for name in ("trader", "twin")}
    baskets |= {"collector": {f"p{p}" for p in range(147)}, "loner": {"rare"}}
    recs_df = recommend(create_orders_df(spark, baskets), NOW + DAY, page_size=12)
    actual = values(recs_df, *recs_df.columns)
    expected = [*brute_force_recommendations(spark, baskets)]
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=2e-10
    )


def test_candidate_fan_out_is_bounded_for_bestseller_buyers(spark, monkeypatch):
    baskets = {
        f"c{n}": {"hit", f"weak{n // 2}", f"strong{n % 20}"} for n in range(2000)
    }
    original_fn = recommendations._ballots
    candidate_counts = []

    def record_candidate_count(*args):
        candidates_df = original_fn(*args)
        candidate_counts.append(
            candidates_df.selectExpr("sum(size(neighbours))").first()[0]
        )
        return candidates_df

    monkeypatch.setattr(recommendations, "_ballots", record_candidate_count)
    recommended_products = values(
        recommend(create_orders_df(spark, baskets), NOW + DAY), "product_id"
    )
    assert len(recommended_products) == 10 * len(baskets) and all(
        "strong" in p for p in recommended_products
    )
    assert 0 < sum(candidate_counts) < 100 * len(baskets)


def test_anomaly_detection_scores_every_hour_of_feed(spark, data_dir):
    scored_df = models.detect_traffic_anomalies(spark, data_dir).where(
        "hour >= '2026-03-31 18:00'"
    )
    scores = values(scored_df, "score")
    assert len(scores) == 4 * 24 and np.isfinite(scores).all()
