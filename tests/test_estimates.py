"""Check that each approximate aggregate is within its error bounds of the exact value."""

from math import ceil, floor

import pytest

from tests.support import get_sample_dir, fetch_sql_rows, collect_tuples
from tillhouse.analytics import queries


@pytest.fixture(params=["large", "wrecked", "empty"])
def data_dir(request, exports):
    return exports.get(request.param) or get_sample_dir("sf0.1")


def test_distinct_buyers(spark, data_dir):
    sql_rows = fetch_sql_rows(
        data_dir,
        """
        SELECT category_id, kind, date_trunc(unit, timezone('UTC', ordered_at))::DATE,
               count(DISTINCT user_id)
        FROM order_items JOIN shop_orders USING (order_id)
        JOIN product_variants USING (variant_id) JOIN products USING (product_id),
             (VALUES ('month', 'month'), ('year', 'year'), ('all', NULL)) periods (kind, unit)
        WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL
        GROUP BY ALL
        """,
    )
    exact = {row[:3]: row[3] for row in sql_rows}
    approx = {
        row[:3]: row[3]
        for row in collect_tuples(queries.approx_distinct_buyers(spark, data_dir))
    }
    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[group] - count) <= max(0.05 * count, 2)
        for group, count in exact.items()
    )


def test_ticket_quantiles(spark, data_dir):
    sql_rows = fetch_sql_rows(
        data_dir,
        """-- uses: dated_orders
        SELECT currency, date_trunc('month', order_date)::DATE, list_sort(list(recognized_revenue))
        FROM dated_orders WHERE recognized_revenue > 0 GROUP BY ALL
        """,
    )
    order_values = {row[:2]: row[2] for row in sql_rows}
    for currency, month, num_orders, *approx in collect_tuples(
        queries.approx_ticket_quantiles(spark, data_dir)
    ):
        sorted_values = order_values.pop((currency, month))
        assert num_orders == len(sorted_values) and approx == sorted(approx)
        for quantile, estimate in zip((0.5, 0.9, 0.99), approx, strict=True):
            min_rank = floor((quantile - 0.005) * num_orders)
            max_rank = ceil((quantile + 0.005) * num_orders)
            assert estimate in sorted_values[max(min_rank - 1, 0) : max_rank]
    assert not order_values


def test_heavy_hitter_variants(spark, data_dir):
    sql_rows = fetch_sql_rows(
        data_dir, "SELECT variant_id, count(*) FROM inventory_movements GROUP BY 1"
    )
    exact = {variant: count for variant, count in sql_rows if variant is not None}
    total = sum(exact.values())
    approx = collect_tuples(queries.approx_heavy_variants(spark, data_dir))
    heavy_hitters = {
        variant for variant, count in exact.items() if count >= 0.001 * total
    }
    assert heavy_hitters <= {variant for variant, _, _ in approx}
    for variant, estimate, reported_total in approx:
        assert reported_total == total and exact[variant] >= 0.0008 * total
        assert abs(estimate - exact[variant]) <= 0.0002 * total
