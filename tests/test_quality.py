from collections import Counter
from decimal import Decimal as D

import pytest

from tests.support import assert_rows_equal, make_source_df, collect_tuples
from tillhouse import Shop
from tillhouse.operators.profiles import count_rows_by_table
from tillhouse.quality import audits, checks, queries, reconciliations, verification
from tillhouse.quality.rules import CHECKS, find_check
from tillhouse.schemas import MONEY, SOURCES
from tillhouse.session import create_small_df


def test_catalog_has_161_distinct_checks():
    assert {
        layer: len(set(layer_checks)) for layer, layer_checks in CHECKS.items()
    } == {
        "bronze": 16,
        "silver": 86,
        "gold": 59,
    }
    kind_counts = Counter(
        check.kind for layer_checks in CHECKS.values() for check in layer_checks
    )
    assert (
        kind_counts["not_null"],
        kind_counts["unique"],
        kind_counts["relationship"],
    ) == (86, 26, 26)


def test_find_check_resolves_every_check_from_its_report_fields():
    for layer, layer_checks in CHECKS.items():
        for check in layer_checks:
            assert find_check(layer, check.kind, check.table, check.column) is check
    with pytest.raises(LookupError):
        find_check("silver", "unique", "users", "email")


def test_batched_failure_counts_match_violation_row_counts(spark):
    rows = [
        (1, None, "a"),
        (1, None, "it's"),
        (2, 1, "b"),
        (None, 9, "b"),
        (None, 9, None),
    ]
    tables = {"t": create_small_df(spark, rows, "id int, parent int, code string")}
    expected = {
        checks.not_null("t", "id"): 2,
        checks.row_rule("t", "id > parent OR code = 'a'"): 2,
        checks.unique("t", "id"): 1,
        checks.unique("t", "code"): 1,
        checks.composite_key("t", "id", "parent"): 2,
        checks.composite_key("t", "id", "parent", skip_nulls=True): 0,
        checks.accepted_values("t", "code", ["it's", "A"]): 2,
        checks.relationship("t", "parent", "t", "id"): 2,
        checks.relationship("t", "id", "t", "parent"): 1,
        checks.relationship("t", "code", "t", "code"): 0,
        checks.audit("everything", lambda tables: tables["t"]): 5,
    }
    assert checks.count_failures(spark, tables, list(expected)) == expected
    violations = {
        str(index): check.violations(tables) for index, check in enumerate(expected)
    }
    assert_rows_equal(
        count_rows_by_table(violations), zip(violations, expected.values())
    )


def test_valid_sources_pass_verification(spark, exports):
    report = verification.verify_sources(
        Shop.open(spark, exports["sound"], SOURCES).sources
    )
    assert [mismatches for _, mismatches in collect_tuples(report)] == [0] * 6


def test_order_total_reconciliation_flags_one_cent_mismatch(spark):
    amounts = {
        "subtotal": D("50.25"),
        "discount_total": D("0.25"),
        "shipping_total": D(5),
    }
    totals = {1: D("55.00"), 2: D("55.01"), 3: None}
    orders = [
        {"order_id": order_id, **amounts, "grand_total": total}
        for order_id, total in totals.items()
    ]
    assert_rows_equal(
        reconciliations.find_order_total_mismatches(
            make_source_df(spark, "orders", *orders)
        ),
        [(2, None, D("55.01"), D("55.00"), D("0.01"))],
    )


def test_line_total_reconciliation_tolerates_one_cent_per_line(spark):
    totals = {1: ["20", "29.99"], 2: ["20", "29.98"], 3: ["20", "29.97"], 4: []}
    orders = [
        {"order_id": order_id, "subtotal": D(60), "discount_total": D(10)}
        for order_id in totals
    ]
    line_items = [
        {"order_id": order_id, "line_total": D(x)}
        for order_id in totals
        for x in totals[order_id]
    ]
    assert_rows_equal(
        reconciliations.find_line_total_mismatches(
            make_source_df(spark, "orders", *orders),
            make_source_df(spark, "order_items", *line_items),
        ),
        [(3, 2, D("49.97"), D(50), D("-0.03"))],
    )


def test_revenue_is_reconciled_per_currency_without_overflow(spark):
    max_amount = D("9999999999.99")
    facts = [("USD", D(100)), ("EUR", D(70)), ("BRL", D(5)), (None, D(1))]
    captures = [
        ("USD", D(90)),
        ("EUR", D(80)),
        ("BRL", D(5)),
        ("JPY", max_amount),
        ("JPY", max_amount),
    ]
    payments = [(*capture, "captured") for capture in captures] + [
        ("BRL", D(5), "refunded")
    ]
    assert_rows_equal(
        reconciliations.find_captured_revenue_mismatches(
            create_small_df(
                spark, facts, "currency string, recognized_revenue decimal(38,2)"
            ),
            create_small_df(
                spark, payments, f"currency string, amount {MONEY}, status string"
            ),
        ),
        [
            ("USD", 100, 90, 10),
            ("EUR", 70, 80, -10),
            ("JPY", 0, 2 * max_amount, -2 * max_amount),
        ],
    )


def test_currency_audit(spark):
    base_schema = "order_id bigint, currency string"
    payments = [(1, "EURO", 100), (2, "USD", 200), (2, "eur", 300), (9, "USD", 400)]
    assert_rows_equal(
        audits.find_currency_violations(
            create_small_df(spark, [(1, None), (2, "EUR")], base_schema),
            create_small_df(spark, [(1, "usd"), (2, "EUR"), (2, "USD")], base_schema),
            create_small_df(spark, payments, f"{base_schema}, payment_id bigint"),
        ),
        [
            ("invalid_currency_code", "fct_orders", "1", None),
            ("invalid_currency_code", "fct_order_items", "1", "usd"),
            ("invalid_currency_code", "stg_payments", "100", "EURO"),
            ("invalid_currency_code", "stg_payments", "300", "eur"),
            ("item_order_currency_mismatch", "fct_order_items", "2", "USD"),
            ("payment_order_currency_mismatch", "stg_payments", "200", "USD"),
            ("payment_order_currency_mismatch", "stg_payments", "300", "eur"),
        ],
    )


@pytest.mark.parametrize(
    ("kind", "columns"),
    [
        ("name", "FULL_NAME username street_name name"),
        ("email", "CUSTOMER_EMAIL email_address e_mail"),
        ("phone", "PHONE_NUMBER mobile telephone"),
        ("address", "STREET_ADDRESS address_id ship_postal_code zip_code"),
        ("password_hash", "PASSWORD_HASH"),
        (
            None,
            "PRODUCT_NAME month_name ship_city surname automobile FULL_DATE old_username",
        ),
    ],
)
def test_pii_column_classification(kind, columns):
    assert {audits.classify_pii_column(column) for column in columns.split()} == {kind}


def test_pii_columns_appear_only_in_silver(spark, exports):
    pii_columns = {
        "name": "users.first_name users.last_name users.company_name categories.name products.name "
        "product_variants.name carriers.name orders.ship_name",
        "email": "users.email",
        "phone": "users.phone carriers.phone",
        "address": "addresses.address_id addresses.postal_code orders.ship_postal_code",
    }
    assert_rows_equal(
        queries.audit_pii_columns(spark, exports["empty"]),
        [
            ("silver", *f"stg_{column}".split("."), kind)
            for kind, columns in pii_columns.items()
            for column in columns.split()
        ],
    )


def test_split_captures_are_not_a_full_payment(spark):
    captures = {1: [100], 2: [40, 60], 3: [101]}
    orders = [
        {"order_id": order_id, "status": "paid", "grand_total": D(100)}
        for order_id in captures
    ]
    payments = [
        {"order_id": order_id, "status": "captured", "amount": D(amount)}
        for order_id, amounts in captures.items()
        for amount in amounts
    ]
    unpaid_orders = verification.find_orders_without_full_payment(
        make_source_df(spark, "orders", *orders),
        make_source_df(spark, "payments", *payments),
    )
    assert_rows_equal(unpaid_orders.select("order_id"), [(2,), (3,)])
