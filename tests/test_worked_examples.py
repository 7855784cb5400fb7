"""Tests for named queries on small synthetic datasets with hand-computed expected results.

Input rows cover each rule's exact boundaries, and every test also checks the column types.
"""

from datetime import date, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, utc_timestamp, make_source_df
from tillhouse import Shop
from tillhouse.analytics import queries as analytics
from tillhouse.quality import queries as quality
from tillhouse.schemas import SOURCES
from tillhouse.tables import LazyTables

NOON = utc_timestamp("2026-03-10 12:00")
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_captured_payments(amounts):
    return table(
        "order_id status amount",
        *((order_id, "captured", D(amount)) for order_id, amount in amounts),
    )


@pytest.fixture
def run(spark):
    def run_query(query, **sources):
        tables = LazyTables(
            SOURCES, lambda name: make_source_df(spark, name, *sources.get(name, ()))
        )
        return query(spark, Shop(tables))

    return run_query


def assert_schema_and_rows(result, schema, *rows):
    expected_schema = StructType.fromDDL(schema.replace("money", "decimal(38,2)"))
    assert result.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    assert_rows_equal(result, rows)


def test_inventory_check_flags_ledger_mismatches(run):
    result = run(
        quality.verify_inventory_ledger,
        inventory=table(
            "variant_id quantity_on_hand", (1, 3), (2, 3), (3, 0), (4, 1), (5, None)
        ),
        inventory_movements=table(
            "variant_id quantity_delta",
            (1, 5),
            (1, -2),
            (1, None),
            (2, 4),
            (5, 1),
            (9, 7),
        ),
    )
    schema = (
        "variant_id long, quantity_on_hand int, ledger_quantity long, difference long"
    )
    assert_schema_and_rows(result, schema, (2, 3, 4, -1), (4, 1, 0, 1))


def test_orders_require_lines_full_payment_and_shipment_depending_on_status(run):
    statuses = ["delivered", "delivered", "shipped", "cancelled", "Delivered"]
    result = run(
        quality.verify_order_completeness,
        orders=table(
            "order_id status grand_total",
            *((*row, D(5)) for row in enumerate(statuses)),
        ),
        order_items=table("order_id", (0,), (1,), (2,), (4,)),
        payments=make_captured_payments([(0, 5), (1, 5), (2, "4.99")]),
        shipments=table("order_id", (0,), (None,)),
    )
    assert_schema_and_rows(
        result,
        "order_id long, problem string, status string",
        (1, "no_shipment", "delivered"),
        (2, "no_full_payment", "shipped"),
        (3, "no_lines", "cancelled"),
    )


MONTH_END = {
    "orders": table(
        "order_id currency ordered_at",
        (1, "USD", utc_timestamp("2026-04-01") - TICK),
        (2, "USD", utc_timestamp("2026-04-01")),
        (3, "USD", utc_timestamp("2026-04-30")),
        (4, None, None),
    ),
    "payments": make_captured_payments([(1, 40), (1, 60), (2, 0), (4, 1)])
    + table(
        "order_id status amount",
        (1, "refunded", D(10)),
        (1, "refunded", D(5)),
        (3, "Captured", D(8)),
    ),
    "order_items": table(
        "order_id qty line_total",
        *[(1, 2, D("45.50"))] * 2,
        (2, 1, D(7)),
        (3, 9, D(8)),
        (4, None, None),
        (5, 1, D(1)),
    ),
}
MARCH, APRIL = date(2026, 3, 1), date(2026, 4, 1)


def test_rfm_scores_count_only_strictly_lower_ranked_customers(run):
    purchases = [(1, 0), (2, 0), (3, 1), (4, 2), (5, 0), (5, 3), (6, 0), (None, 0)]
    result = run(
        analytics.customer_value_scores,
        orders=table(
            "order_id user_id currency ordered_at",
            *(
                (i, user_id, "USD", NOON + days * DAY)
                for i, (user_id, days) in enumerate(purchases)
            ),
        ),
        payments=make_captured_payments(enumerate([50, 40, 20, 20, 5, 5, 0, 9])),
    )
    days = [date(2026, 3, 10 + offset) for offset in range(4)]
    assert_schema_and_rows(
        result,
        "customer_key long, currency string, first_order_date date, last_order_date date, "
        "paid_orders long, lifetime_revenue money, recency_score int, frequency_score int, "
        "value_score int",
        (1, "USD", days[0], days[0], 1, 50, 1, 1, 5),
        (2, "USD", days[0], days[0], 1, 40, 1, 1, 4),
        (3, "USD", days[1], days[1], 1, 20, 3, 1, 2),
        (4, "USD", days[2], days[2], 1, 20, 4, 1, 2),
        (5, "USD", days[0], days[3], 2, 10, 5, 5, 1),
    )


def test_cart_recovery_window_excludes_zero_and_includes_168_hours(run):
    window_end = NOON + 168 * HOUR
    orders = [
        (10, 1, NOON),
        (20, 2, NOON + TICK),
        (31, 3, window_end),
        (30, 3, window_end),
        (40, 4, window_end + TICK),
    ]
    result = run(
        analytics.abandoned_cart_recovery,
        carts=table(
            "cart_id user_id status updated_at",
            *((user_id, user_id, "abandoned", NOON) for user_id in (1, 2, 3, 4)),
            (5, None, "abandoned", NOON),
            (6, 2, "active", NOON),
        ),
        cart_items=table(
            "cart_id variant_id",
            *(
                (cart_id, variant_id)
                for cart_id in range(7)
                for variant_id in (7, 7, 8)
            ),
        ),
        orders=table("order_id user_id ordered_at", *orders, (29, 3, NOON + HOUR)),
        order_items=table(
            "order_id variant_id", *((row[0], 7) for row in orders), (20, 8), (29, 9)
        ),
    )
    assert_schema_and_rows(
        result,
        "cart_id long, user_id long, cart_variants long, order_id long, ordered_at timestamp, "
        "shared_variants long",
        (1, 1, 2, None, None, 0),
        (2, 2, 2, 20, NOON + TICK, 2),
        (3, 3, 2, 30, window_end, 1),
        (4, 4, 2, None, None, 0),
    )


def test_backlog_snapshot_is_taken_at_utc_midnight(run):
    midnight = utc_timestamp("2026-03-11")
    result = run(
        analytics.open_order_backlog,
        order_status_history=table(
            "history_id order_id status changed_at",
            (2, 1, "paid", NOON),
            (1, 1, "pending", NOON),
            (3, 1, "Shipped", midnight),
            (4, 1, "shipped", midnight + DAY),
            (5, 2, "paid", midnight - TICK),
            (6, 2, None, midnight),
        ),
    )
    expected_counts = {
        (10, "paid"): 2,
        (11, "paid"): 1,
        (12, "paid"): 1,
        (12, "shipped"): 1,
    }
    assert_schema_and_rows(
        result,
        "backlog_date date, status string, open_orders long",
        *(
            (date(2026, 3, day), status, expected_counts.get((day, status), 0))
            for day in (10, 11, 12)
            for status in ("pending", "paid", "processing", "shipped")
        ),
    )


def make_stock_movements(*deltas_by_hour):
    rows = [
        (i, 1, delta, NOON + hours * HOUR)
        for i, (hours, delta) in enumerate(deltas_by_hour)
    ]
    return table(
        "movement_id variant_id quantity_delta created_at", *rows, (99, 1, 50, None)
    )


def test_stockout_starts_at_zero_and_simultaneous_movements_are_netted(run):
    movements = make_stock_movements(
        (0, 2), (1, -2), (1, 1), (2, -1), (3, -3), (4, 4), (5, -1)
    )
    assert_schema_and_rows(
        run(analytics.stockout_intervals, inventory_movements=movements),
        "variant_id long, started_at timestamp, ended_at timestamp, lowest_balance long",
        (1, NOON + 2 * HOUR, NOON + 4 * HOUR, -3),
        (1, NOON + 5 * HOUR, None, 0),
    )


def test_stock_at_order_time_includes_only_strictly_earlier_movements(run):
    result = run(
        analytics.stock_at_order_time,
        inventory_movements=make_stock_movements((0, 2)),
        orders=table("order_id ordered_at", (1, NOON), (2, NOON + TICK), (3, None)),
        order_items=table(
            "order_id variant_id qty", (1, 1, 1), (2, 1, 1), (2, 1, 1), (3, 1, 1)
        ),
    )
    assert_schema_and_rows(
        result,
        "order_id long, variant_id long, ordered_at timestamp, ordered_qty long, "
        "stock_before long, is_oversold boolean",
        (1, 1, NOON, 1, 0, True),
        (2, 1, NOON + TICK, 2, 2, False),
    )


def test_parcel_is_overdue_only_when_transit_exceeds_seven_days(run):
    transit_times = [
        0 * DAY,
        HOUR,
        7 * DAY + 999_999 * TICK,
        7 * DAY + 10**6 * TICK,
        -TICK,
    ]
    result = run(
        analytics.carrier_delivery_times,
        orders=table("order_id ship_country_code", (1, "BR")),
        shipments=table(
            "order_id carrier_id shipped_at delivered_at",
            *((1, 5, NOON, NOON + transit_time) for transit_time in transit_times),
            (1, 5, None, NOON),
            (2, None, NOON, None),
        ),
    )
    assert_schema_and_rows(
        result,
        "carrier_id long, ship_country_code string, shipped_parcels long, delivered_parcels long, "
        "median_seconds long, p90_seconds long, mean_seconds double, overdue_share double",
        (5, "BR", 5, 4, 3600, 604_801, 303_300.25, 0.25),
        (None, None, 1, 0, None, None, None, None),
    )


def test_payment_reconciliation_flags_one_cent_differences(run):
    result = run(
        quality.reconcile_order_payments,
        orders=table(
            "order_id currency grand_total", *((i, "USD", D(100)) for i in range(4))
        ),
        payments=make_captured_payments(
            [(1, 40), (1, 60), (2, "100.01"), (3, "99.99")]
        ),
    )
    assert_schema_and_rows(
        result,
        "order_id long, currency string, problem string, grand_total decimal(12,2), "
        "recognized_revenue money, refunded_amount money, difference money",
        (2, "USD", "overcharged", 100, D("100.01"), 0, D("0.01")),
        (3, "USD", "undercharged", 100, D("99.99"), 0, D("-0.01")),
    )
