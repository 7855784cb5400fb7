from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tests.support import assert_rows_equal, utc_timestamp, make_source_df
from tillhouse import Shop
from tillhouse.models import gold
from tillhouse.models.silver import conform
from tillhouse.operators.contracts import ContractError
from tillhouse.schemas import GOLD, LAKE, SOURCES
from tillhouse.session import create_small_df
from tillhouse.sources.lake import conform_to_lake


def silver(spark, source, *records):
    return conform(source, make_source_df(spark, source, *records))


def test_declared_table_and_column_counts():
    assert len(SOURCES) == 16
    assert sum(map(len, SOURCES.values())) == 128
    assert sum(map(len, LAKE.values())) == 127


def test_models_match_declared_schemas(spark, exports):
    shop = Shop.open(spark, exports["sound"], needs=SOURCES)
    for name, columns in GOLD.items():
        assert shop.gold[name].dtypes == list(columns.items())
    for name, columns in SOURCES.items():
        assert shop.silver[name].dtypes == [
            (
                (f"{column}_utc", "timestamp_ntz")
                if dtype == "timestamp"
                else (column, dtype)
            )
            for column, dtype in columns.items()
        ]


@pytest.mark.parametrize(
    "time",
    [
        "2021-01-01 01:30",
        "2018-02-18 02:30",
        "2018-11-04 00:30",
        "1969-12-31 23:59:59.5",
    ],
)
def test_silver_timestamps_are_utc_across_dst_transitions(spark, time):
    carriers = silver(spark, "carriers", {"created_at": utc_timestamp(time)})
    assert_rows_equal(
        carriers.select("created_at_utc"), [(datetime.fromisoformat(time),)]
    )


def test_naive_timestamps_are_treated_as_utc(spark):
    schema = "carrier_id bigint, name string, phone string, created_at timestamp_ntz"
    time = "2018-11-04 00:30"
    carriers = create_small_df(
        spark, [(1, "A", None, datetime.fromisoformat(time))], schema
    )
    assert conform(
        "carriers", carriers
    ).first().created_at_utc == datetime.fromisoformat(time)
    assert_rows_equal(
        conform_to_lake("carriers", carriers), [(1, "A", None, utc_timestamp(time))]
    )


def test_silver_restores_exact_decimal_amounts_from_lake(spark):
    line_item = {
        "unit_price": D("9999999999.99"),
        "discount": D("0.145"),
        "line_total": D("1.01"),
    }
    lake_df = conform_to_lake(
        "order_items", make_source_df(spark, "order_items", line_item)
    )
    assert_rows_equal(
        conform("order_items", lake_df).select(*line_item), [tuple(line_item.values())]
    )


def test_only_search_column_is_optional(spark):
    products = make_source_df(
        spark, "products", {"product_id": 1, "search": "'lamp':1"}
    )
    assert conform("products", products.drop("search")).first().search is None
    with pytest.raises(ContractError, match="missing_column slug"):
        conform("products", products.drop("slug"))


def test_customer_can_be_active_and_deleted(spark):
    users = silver(
        spark,
        "users",
        {"user_id": 1, "is_active": False},
        {
            "user_id": 2,
            "is_active": True,
            "deleted_at": utc_timestamp("2026-09-08 12:00"),
        },
    )
    assert_rows_equal(
        gold.dim_customer(users), [(1, False, None, False), (2, True, None, True)]
    )


def test_dim_date_uses_iso_weeks_and_calendar_years(spark):
    timestamps = [
        utc_timestamp("2021-01-01 01:30"),
        utc_timestamp("2026-09-08 10:00"),
        utc_timestamp("2026-09-08 22:00"),
    ]
    orders = silver(
        spark, "orders", {}, *({"ordered_at": timestamp} for timestamp in timestamps)
    )
    assert_rows_equal(
        gold.dim_date(orders),
        [
            (20210101, date(2021, 1, 1), 1, 5, 53, 1, "January", 1, 2021),
            (20260908, date(2026, 9, 8), 8, 2, 37, 9, "September", 3, 2026),
        ],
    )


def test_dim_product_keeps_orphans_and_uses_direct_category(spark):
    variants = [
        {"variant_id": 10 * product_id, "product_id": product_id}
        for product_id in (1, 2, 3)
    ]
    products = [
        {"product_id": 1, "category_id": 6},
        {"product_id": 2, "category_id": 99},
    ]
    categories = [
        {"category_id": 5, "name": "Home"},
        {"category_id": 6, "name": "Lamps", "parent_category_id": 5},
    ]
    dimension = gold.dim_product(
        silver(spark, "product_variants", *variants),
        silver(spark, "products", *products),
        silver(spark, "categories", *categories),
    )
    assert_rows_equal(
        dimension.select("product_key", "product_id", "category_id", "category_name"),
        [(10, 1, 6, "Lamps"), (20, 2, 99, None), (30, 3, None, None)],
    )


@pytest.fixture(scope="module")
def order_facts(spark):
    payments_by_order = {
        1: [(100, "captured")],
        2: [(75, "pending")],
        3: [(50, "failed")],
        4: [(25, "refunded")],
        5: [(40, "captured"), (60, "captured")],
        6: [],
        7: [(0, "captured")],
    }
    orders = [
        {
            "order_id": order_id,
            "currency": "USD",
            "ordered_at": utc_timestamp(f"2026-09-0{order_id} 01:00"),
        }
        for order_id in payments_by_order
    ]
    payment_rows = [
        {"order_id": order_id, "amount": D(amount), "status": status}
        for order_id, attempts in payments_by_order.items()
        for amount, status in attempts
    ]
    return gold.fct_orders(
        silver(spark, "orders", *orders), silver(spark, "payments", *payment_rows)
    )


def test_fct_orders_aggregates_payments_without_join_fanout(order_facts):
    assert_rows_equal(
        order_facts.select("date_key", *gold.PAYMENT_MEASURES),
        [
            (20260901, 100, 0, 1, 1, 0),
            (20260902, 0, 0, 1, 0, 0),
            (20260903, 0, 0, 1, 0, 0),
            (20260904, 0, 25, 1, 0, 1),
            (20260905, 100, 0, 2, 2, 0),
            (20260906, 0, 0, 0, 0, 0),
            (20260907, 0, 0, 1, 1, 0),
        ],
    )


def test_fct_order_items_drops_orphans_and_preserves_line_totals(spark, order_facts):
    line_items = [
        {"order_id": order_id, "qty": 3, "line_total": D(1)}
        for order_id in (2, 5, 5, 99)
    ]
    facts = gold.fct_order_items(silver(spark, "order_items", *line_items), order_facts)
    assert_rows_equal(
        facts.select("order_id", "currency", "has_captured_payment", "line_total"),
        [(2, "USD", False, 1), (5, "USD", True, 1), (5, "USD", True, 1)],
    )
