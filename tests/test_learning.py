"""Test holdout accuracy on the largest sample dataset, data leakage, and dirty or empty input."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from math import ceil, isfinite

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from tests.support import (
    assert_rows_equal,
    get_sample_dir,
    fetch_sql_rows,
    collect_tuples,
)
from tillhouse.functions.dates import utc_midnight
from tillhouse.learning import (
    conversion,
    demand,
    queries,
    recommendations,
    segments,
    transit,
)
from tillhouse.session import create_small_df
from tillhouse.shop import read_tables
from tillhouse.sources.storage import new_folder

JULY = date(2026, 7, 1)
OCTOBER = date(2026, 10, 1)
NOVEMBER = date(2026, 11, 2)

FIRST_PURCHASES_SQL = """
    SELECT user_id, product_id, min(ordered_at) < TIMESTAMPTZ '2026-10-01 00:00:00+00'
    FROM order_items JOIN shop_orders USING (order_id) JOIN product_variants USING (variant_id)
    WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
"""


@pytest.fixture
def large():
    return get_sample_dir("sf0.1")


def quality(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/quality").first()


def test_conversion_model_ranks_holdout_carts_and_is_calibrated(spark, large, tmp_path):
    tables = read_tables(spark, large, "carts", "cart_items")
    scores = dict(collect_tuples(conversion.run(*tables, JULY, str(tmp_path))))
    statuses = dict(fetch_sql_rows(large, "SELECT cart_id, status FROM carts"))
    positives, negatives = (
        np.array(
            [score for cart_id, score in scores.items() if statuses[cart_id] == status]
        )
        for status in ("converted", "abandoned")
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.75
    assert (
        abs(
            np.r_[positives, negatives].mean()
            - len(positives) / (len(positives) + len(negatives))
        )
        < 0.03
    )
    assert quality(spark, tmp_path).area_under_roc == pytest.approx(auc, abs=0.005)


def test_conversion_model_does_not_leak_holdout_labels(spark, exports, tmp_path):
    carts, items = read_tables(spark, exports["wrecked"], "carts", "cart_items")
    is_before_cutoff = col("created_at") < utc_midnight(JULY)
    relabeled = carts.withColumn(
        "status", when(is_before_cutoff, col("status")).otherwise("converted")
    )
    scores = collect_tuples(conversion.run(relabeled, items, JULY, str(tmp_path)))
    assert len(scores) == carts.filter(~is_before_cutoff).count()
    assert all(0 <= probability <= 1 for _, probability in scores)
    assert_rows_equal(queries.cart_conversion_model(spark, exports["wrecked"]), scores)

    saved_model = PipelineModel.load(f"{tmp_path}/model")
    features = conversion.build_cart_features(carts.filter(~is_before_cutoff), items)
    assert_rows_equal(conversion.score(saved_model, features).drop("label"), scores)


def test_transit_model_beats_median_baseline(spark, large, tmp_path):
    tables = read_tables(spark, large, "shipments", "orders")
    predictions = dict(collect_tuples(transit.run(*tables, JULY, str(tmp_path))))
    deliveries = fetch_sql_rows(
        large,
        """
        SELECT shipment_id, (epoch_us(delivered_at) - epoch_us(shipped_at)) / 36e8,
               delivered_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
        FROM shipments WHERE delivered_at >= shipped_at
        """,
    )
    median = np.median(
        [hours for _, hours, is_before_cutoff in deliveries if is_before_cutoff]
    )
    holdout = np.array(
        [
            (hours, predictions[key])
            for key, hours, _ in deliveries
            if key in predictions
        ]
    )
    mae = np.abs(holdout[:, 0] - holdout[:, 1]).mean()
    assert mae <= 0.5 * np.abs(holdout[:, 0] - median).mean()
    assert quality(spark, tmp_path).error_hours == pytest.approx(mae)


def test_transit_model_scores_all_dirty_shipments_without_label_leakage(
    spark, exports, tmp_path
):
    shipments, orders = read_tables(spark, exports["wrecked"], "shipments", "orders")
    is_holdout = col("shipped_at") >= utc_midnight(JULY)
    masked_shipments = shipments.withColumn(
        "delivered_at", when(~is_holdout, col("delivered_at"))
    )
    predictions = collect_tuples(
        transit.run(masked_shipments, orders, JULY, str(tmp_path))
    )
    assert len(predictions) == shipments.filter(is_holdout).count()
    assert all(isfinite(hours) and hours >= 0 for _, hours in predictions)
    assert_rows_equal(
        queries.delivery_time_model(spark, exports["wrecked"]), predictions
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_segments_have_low_variance_and_saved_model_reproduces_them(
    spark, tmp_path, scale
):
    tables = read_tables(spark, get_sample_dir(scale), "orders", "order_items")
    result = segments.run(*tables, str(tmp_path))
    rows = np.array(collect_tuples(result))
    log_features = np.log1p(rows[:, 1:4])
    labels = rows[:, 4]
    scaled = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    clusters = [scaled[labels == segment] for segment in range(5)]
    assert set(labels) == set(range(5))
    assert (
        sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
        <= 0.35 * scaled.size
    )

    saved_model = PipelineModel.load(f"{tmp_path}/model")
    assert_rows_equal(
        segments.assign(saved_model, result.drop("segment")), collect_tuples(result)
    )


def test_segment_features_match_sql(spark, exports):
    expected = fetch_sql_rows(
        exports["wrecked"],
        """
        SELECT user_id, count(DISTINCT order_id), coalesce(sum(qty) FILTER (qty > 0), 0)::BIGINT,
               max(max(day)) OVER () - max(day)
        FROM (SELECT *, timezone('UTC', ordered_at)::DATE AS day FROM shop_orders)
        LEFT JOIN order_items USING (order_id)
        WHERE user_id IS NOT NULL AND day IS NOT NULL
        GROUP BY user_id
        """,
    )
    assert_rows_equal(
        queries.customer_segments(spark, exports["wrecked"]).drop("segment"), expected
    )


def get_purchases_by_customer(data_dir):
    """Return each customer's products, split by whether the first purchase was before October."""
    before, after = defaultdict(set), defaultdict(set)
    for customer, product, is_before_cutoff in fetch_sql_rows(
        data_dir, FIRST_PURCHASES_SQL
    ):
        (before if is_before_cutoff else after)[customer].add(product)
    return before, after


def test_recommendations_beat_popularity_baseline(spark, large, tmp_path):
    tables = read_tables(spark, large, "order_items", "orders", "product_variants")
    result = recommendations.run(
        recommendations.get_first_purchases(*tables), OCTOBER, str(tmp_path)
    )
    recommended = defaultdict(set)
    for customer, _, product, _ in collect_tuples(result):
        recommended[customer].add(product)

    purchased, holdout = get_purchases_by_customer(large)
    buyer_counts = Counter(
        product for products in purchased.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits, baseline_hits = [], []
    for customer in purchased.keys() & holdout.keys():
        popular = [
            product for product in best_sellers if product not in purchased[customer]
        ][:10]
        hits.append(bool(holdout[customer] & recommended[customer]))
        baseline_hits.append(bool(holdout[customer] & set(popular)))
    assert np.mean(hits) > 1.4 * np.mean(baseline_hits)
    assert tuple(quality(spark, tmp_path)) == (len(hits), pytest.approx(np.mean(hits)))


def compute_expected_affinities(histories):
    """Compute affinities between shelves (product clusters) from each history's list of shelves."""
    scale = recommendations.FIXED_POINT_SCALE
    damping = recommendations.DAMPING_PURCHASES
    weights = defaultdict(Counter)
    affinities = defaultdict(dict)
    for shelves in histories:
        for shelf in shelves:
            for related, count in (Counter(shelves) - Counter([shelf])).items():
                weights[shelf][related] += ceil(
                    count * scale / (len(shelves) + damping)
                )
    for shelf, row in weights.items():
        affinities[shelf] = {
            other: ceil(row[other] / row.total() * scale) / scale for other in row
        }
    return affinities


@pytest.mark.parametrize("shop, shelves", [("wrecked", 3), ("sample", 60)])
def test_recommendations_match_brute_force_scoring_of_full_catalog(
    spark, exports, tmp_path, shop, shelves
):
    tables = read_tables(
        spark, exports[shop], "order_items", "orders", "product_variants"
    )
    purchases = recommendations.get_first_purchases(*tables)
    result = recommendations.run(purchases, OCTOBER, str(tmp_path), shelves=shelves)
    actual = defaultdict(list)
    for customer, _, product, score in sorted(collect_tuples(result)):
        actual[customer].append((product, score))

    model = recommendations.Model.load(spark, f"{tmp_path}/model")
    products = {row.product_id: row for row in model.products.collect()}
    prior = recommendations.PRIOR_PURCHASES
    histories = get_purchases_by_customer(exports[shop])[0]
    affinities = compute_expected_affinities(
        [products[product].shelf for product in purchased]
        for purchased in histories.values()
    )
    for customer, purchased in histories.items():
        shelf_weights = Counter(products[product].shelf for product in purchased)
        for product in purchased:
            shelf_weights.update(affinities[products[product].shelf])
        total_weight = prior + 2 * len(purchased)
        scores = {
            candidate: row.share
            * (prior + shelf_weights[row.shelf] / row.shelf_share)
            / total_weight
            for candidate, row in products.items()
            if candidate not in purchased
        }
        expected_scores = pytest.approx(sorted(scores.values(), reverse=True)[:10])
        assert [score for _, score in actual[customer]] == expected_scores
        assert [
            scores.pop(product) for product, _ in actual[customer]
        ] == expected_scores


def test_products_in_long_histories_are_clustered_by_co_purchase(spark, tmp_path):
    rows = [(customer, customer % 2) for customer in range(20)]
    rows += [(product % 2, product) for product in range(2, 1200)]
    purchases = create_small_df(spark, rows, "customer_key long, product_id long")
    model = recommendations.train(purchases, str(tmp_path), shelves=2)
    assert_rows_equal(
        model.products.select("product_id", "shelf"),
        [(product, 1 + product % 2) for product in range(1200)],
    )
    recommended = recommendations.recommend(
        model, purchases.filter("customer_key = 7"), count=600
    )
    assert_rows_equal(recommended.select("product_id"), zip([0, *range(3, 1200, 2)]))


def make_purchases_df(spark, histories):
    rows = [
        (customer, product)
        for customer, purchased in enumerate(histories)
        for product in purchased
    ]
    return create_small_df(spark, rows, "customer_key long, product_id long")


@pytest.mark.parametrize("catalog", [100, recommendations.NUM_SHELVES + 100])
def test_co_purchased_best_sellers_are_recommended_for_each_other(
    spark, tmp_path, catalog
):
    histories = [[20], [21], *[[20, 21]] * 10]
    histories += [[product] for product in range(20)] * 15
    histories += [[product] for product in range(22, catalog)]
    purchases = make_purchases_df(spark, histories)
    model = recommendations.train(purchases, str(tmp_path))
    recommended = recommendations.recommend(model, purchases.filter("customer_key < 2"))
    top_ranked = recommended.filter("recommendation_rank = 1").select(
        "customer_key", "product_id"
    )
    assert_rows_equal(top_ranked, [(0, 21), (1, 20)])


def test_only_products_without_co_purchases_remain_unclustered(spark, tmp_path):
    niche_histories = [[10], [10, 11], [11, 12], [20, 21], [20, 21]]
    chain_histories = [[product, product + 1] for product in range(5)]
    purchases = make_purchases_df(
        spark, [*niche_histories, *chain_histories, [0], [0], [30]]
    )
    model = recommendations.train(purchases, str(tmp_path), shelves=1)
    products_by_shelf = defaultdict(list)
    for product, shelf in sorted(
        collect_tuples(model.products.select("product_id", "shelf"))
    ):
        products_by_shelf[shelf].append(product)
    assert products_by_shelf.pop(0) == [30]
    assert sorted(products_by_shelf.values()) == [
        [0, 1, 2, 3, 4, 5],
        [10, 11, 12],
        [20, 21],
    ]
    recommended = recommendations.recommend(
        model, purchases.filter("customer_key = 0"), count=1
    )
    assert_rows_equal(recommended.select("product_id"), [(11,)])


def test_candidate_count_is_bounded_by_history_size_and_top_n(spark, tmp_path):
    rng = np.random.default_rng(0)
    weights = 1 / np.arange(1, 601)
    histories = [
        set(rng.choice(600, 15, p=weights / weights.sum()).tolist()) for _ in range(300)
    ]
    purchases = make_purchases_df(spark, histories)
    model = recommendations.train(purchases, str(tmp_path), shelves=40)
    candidates = recommendations._candidates(model, purchases, 10).filter(
        "share IS NOT NULL"
    )
    assert candidates.count() < 2 * sum(len(purchased) + 10 for purchased in histories)


def test_recommendations_do_not_depend_on_per_task_size_limits(
    spark, exports, monkeypatch
):
    tables = read_tables(
        spark, exports["wrecked"], "order_items", "orders", "product_variants"
    )
    purchases = recommendations.get_first_purchases(*tables)

    def collect_recommendations():
        return collect_tuples(
            recommendations.run(purchases, OCTOBER, new_folder(spark, "run"), shelves=3)
        )

    expected = collect_recommendations()
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_BLOCK", 2)
    monkeypatch.setattr(recommendations, "KNOWN_PLACES", 0)
    assert sorted(collect_recommendations()) == sorted(expected)


def test_recommendations_do_not_depend_on_purchase_partitioning(
    spark, exports, monkeypatch
):
    expected = collect_tuples(
        queries.product_recommendations(spark, exports["wrecked"])
    )
    monkeypatch.setattr(recommendations, "PURCHASES_PER_LANE", 3)
    assert_rows_equal(
        queries.product_recommendations(spark, exports["wrecked"]), expected
    )


def test_forecast_beats_last_week_baseline(spark, large, tmp_path):
    tables = read_tables(
        spark, large, "order_items", "orders", "product_variants", "products"
    )
    rows = collect_tuples(
        demand.run(demand.aggregate_weekly_demand(*tables), NOVEMBER, str(tmp_path))
    )
    weekly_demand = fetch_sql_rows(
        large,
        """
        SELECT category_id, date_trunc('week', timezone('UTC', ordered_at))::DATE, sum(qty)::BIGINT
        FROM order_items JOIN shop_orders USING (order_id)
        JOIN product_variants USING (variant_id) JOIN products USING (product_id)
        WHERE qty > 0 AND category_id IS NOT NULL AND ordered_at IS NOT NULL
        GROUP BY ALL
        """,
    )
    actual = Counter({row[:2]: row[2] for row in weekly_demand})
    weeks = [NOVEMBER + timedelta(weeks=offset) for offset in range(8)]
    known_categories = {category for category, week in actual if week < NOVEMBER}
    assert sorted((category, week, units) for category, week, _, units in rows) == [
        (category, week, actual[category, week])
        for category in sorted(known_categories)
        for week in weeks
    ]
    rmse = np.sqrt(np.mean([(forecast - units) ** 2 for _, _, forecast, units in rows]))
    metrics = quality(spark, tmp_path)
    assert metrics.error_units == pytest.approx(rmse)
    assert (
        rmse < 0.8 * metrics.last_week_error_units
        and rmse < 0.5 * metrics.zero_error_units
    )


def test_forecast_captures_yearly_seasonality_and_ignores_future_data(spark):
    units_by_week = {
        week: 500 if week % 52 == 3 else 100 for week in range(-104, 0)
    } | {0: 10**6}
    rows = [
        (1, NOVEMBER + timedelta(weeks=week), units)
        for week, units in units_by_week.items()
    ]
    history = create_small_df(
        spark, rows, "category_id bigint, week_start date, units bigint"
    )
    forecasts = [
        row[2]
        for row in sorted(collect_tuples(demand.forecast_demand(history, NOVEMBER)))
    ]
    assert forecasts.pop(3) > 300 and all(75 < forecast < 125 for forecast in forecasts)
    with pytest.raises(ValueError, match="Monday"):
        demand.forecast_demand(history, OCTOBER)


def forecast_first_week(spark, weekly_units):
    """Return the first week's forecast for one category, given its weekly units, oldest first."""
    rows = [
        (1, NOVEMBER + timedelta(weeks=week), units)
        for week, units in enumerate(weekly_units, -len(weekly_units))
    ]
    history = create_small_df(
        spark, rows, "category_id bigint, week_start date, units bigint"
    )
    return min(collect_tuples(demand.forecast_demand(history, NOVEMBER)))[2]


def test_demand_spike_five_years_ago_affects_forecast(spark):
    weekly_units = [100] * (6 * 52)
    assert forecast_first_week(spark, weekly_units) == pytest.approx(100)
    weekly_units[-5 * 52] = 9_000
    assert forecast_first_week(spark, weekly_units) > 150


def test_trend_weight_increases_gradually_with_history_length(spark):
    def compute_trend_weight(weeks):
        level = 100 * (weeks + 1) / 2
        next_units = 100 * (weeks + 1)
        return (forecast_first_week(spark, range(100, next_units, 100)) - level) / (
            next_units - level
        )

    increments = np.diff([compute_trend_weight(weeks) for weeks in range(11, 15)])
    assert 0 < increments.min() and increments.max() < 0.08


@pytest.mark.parametrize(
    "query",
    [
        queries.cart_conversion_model,
        queries.delivery_time_model,
        queries.customer_segments,
        queries.product_recommendations,
        queries.category_demand_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, exports, query):
    assert query(spark, exports["empty"]).isEmpty()
