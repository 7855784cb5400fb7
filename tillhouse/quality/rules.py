"""The 161 data quality checks in a build: 16 on Bronze, 86 on Silver and 59 on Gold.

Bronze and Silver tables are referenced by source name. Gold checks can also read Silver tables.
"""

from pyspark.sql import DataFrame

from tillhouse import schemas
from tillhouse.models.gold import ORDER_AMOUNTS
from tillhouse.quality import audits, reconciliations
from tillhouse.quality.checks import (
    Check,
    accepted_values,
    audit,
    composite_key,
    not_null,
    relationship,
    row_rule,
    unique,
)
from tillhouse.schemas import GOLD, SOURCES, record_key
from tillhouse.tables import Tables

LINE_OUT_OF_RANGE = (
    "qty <= 0 OR unit_price < 0 OR line_total < 0 OR discount < 0 OR discount > 1"
)
NEGATIVE_ORDER_AMOUNT = " OR ".join(f"{name} < 0" for name in ORDER_AMOUNTS)


def _not_null_checks(table: str, *columns: str) -> list[Check]:
    return [not_null(table, column) for column in columns]


def _unique_key_checks(table: str, *natural_keys: str) -> list[Check]:
    """Build not-null and uniqueness checks for the table's first column and each natural key."""
    columns = (record_key(table), *natural_keys)
    return [
        make_check(table, column)
        for column in columns
        for make_check in (not_null, unique)
    ]


def _nullable_fk_checks(table: str, **parents: str) -> list[Check]:
    """Build checks that each column is either null or references a row in its parent table."""
    return [
        relationship(table, column, parent_table, record_key(parent_table))
        for column, parent_table in parents.items()
    ]


def _required_fk_checks(table: str, **parents: str) -> list[Check]:
    return _not_null_checks(table, *parents) + _nullable_fk_checks(table, **parents)


def _get_monetary_tables(tables: Tables) -> list[DataFrame]:
    return [tables[name] for name in ("fct_orders", "fct_order_items", "payments")]


def _find_gold_pii_columns(tables: Tables) -> DataFrame:
    return audits.find_pii_columns({name: tables[name] for name in GOLD})


BRONZE_CHECKS = tuple(not_null(table, record_key(table)) for table in SOURCES)

SILVER_CHECKS = (
    *_unique_key_checks("users"),
    *_unique_key_checks("addresses"),
    *_nullable_fk_checks("addresses", user_id="users"),
    *_unique_key_checks("categories", "slug"),
    *_nullable_fk_checks("categories", parent_category_id="categories"),
    *_unique_key_checks("products", "slug"),
    *_nullable_fk_checks("products", category_id="categories"),
    *_unique_key_checks("product_variants", "sku"),
    *_nullable_fk_checks("product_variants", product_id="products"),
    row_rule("product_variants", "price < 0"),
    *_unique_key_checks("product_images"),
    *_nullable_fk_checks("product_images", product_id="products"),
    composite_key("product_images", "product_id", "sort_order"),
    *_unique_key_checks("inventory"),
    *_nullable_fk_checks("inventory", variant_id="product_variants"),
    row_rule("inventory", "quantity_on_hand < 0 OR quantity_reserved < 0"),
    *_unique_key_checks("carriers", "name"),
    *_unique_key_checks("carts", "session_token"),
    *_nullable_fk_checks("carts", user_id="users"),
    accepted_values("carts", "status", schemas.CART_STATUSES),
    *_required_fk_checks("cart_items", cart_id="carts", variant_id="product_variants"),
    composite_key("cart_items", "cart_id", "variant_id"),
    row_rule("cart_items", "qty <= 0"),
    *_unique_key_checks("orders", "order_number"),
    *_required_fk_checks("orders", user_id="users"),
    accepted_values("orders", "status", schemas.ORDER_STATUSES),
    row_rule("orders", NEGATIVE_ORDER_AMOUNT),
    *_required_fk_checks(
        "order_items", order_id="orders", variant_id="product_variants"
    ),
    composite_key("order_items", "order_id", "variant_id"),
    row_rule("order_items", LINE_OUT_OF_RANGE),
    *_unique_key_checks("order_status_history"),
    *_required_fk_checks("order_status_history", order_id="orders"),
    accepted_values("order_status_history", "status", schemas.ORDER_STATUSES),
    *_unique_key_checks("payments"),
    *_required_fk_checks("payments", order_id="orders"),
    *_not_null_checks("payments", "currency"),
    accepted_values("payments", "provider", schemas.PAYMENT_PROVIDERS),
    accepted_values("payments", "status", schemas.PAYMENT_STATUSES),
    row_rule("payments", "amount < 0"),
    *_unique_key_checks("shipments"),
    *_required_fk_checks("shipments", order_id="orders", carrier_id="carriers"),
    row_rule("shipments", "delivered_at_utc < shipped_at_utc"),
    *_unique_key_checks("inventory_movements"),
    *_required_fk_checks("inventory_movements", variant_id="product_variants"),
    *_nullable_fk_checks("inventory_movements", order_id="orders"),
    accepted_values("inventory_movements", "reason", schemas.MOVEMENT_REASONS),
    row_rule("inventory_movements", "quantity_delta = 0"),
)

GOLD_RULES = (
    *_unique_key_checks("dim_customer"),
    *_not_null_checks("dim_customer", "is_active", "created_at_utc", "is_deleted"),
    *_unique_key_checks("dim_date"),
    *_not_null_checks("dim_date", "full_date"),
    *_unique_key_checks("dim_product", "sku"),
    *_required_fk_checks("dim_product", product_id="products"),
    *_nullable_fk_checks("dim_product", category_id="categories"),
    *_not_null_checks(
        "dim_product",
        "list_price",
        "currency",
        "product_is_active",
        "variant_is_active",
    ),
    *_not_null_checks("fct_orders", *GOLD["fct_orders"]),
    unique("fct_orders", "order_id"),
    unique("fct_orders", "order_number"),
    *_nullable_fk_checks(
        "fct_orders", date_key="dim_date", customer_key="dim_customer"
    ),
    *_not_null_checks("fct_order_items", *GOLD["fct_order_items"]),
    composite_key("fct_order_items", "order_id", "product_key", skip_nulls=True),
    *_nullable_fk_checks(
        "fct_order_items", order_id="fct_orders", product_key="dim_product"
    ),
    *_nullable_fk_checks(
        "fct_order_items", date_key="dim_date", customer_key="dim_customer"
    ),
)

GOLD_AUDITS = (
    audit(
        "reconcile_order_totals",
        lambda tables: reconciliations.find_order_total_mismatches(
            tables["fct_orders"]
        ),
        key=("order_id",),
    ),
    audit(
        "reconcile_item_totals",
        lambda tables: reconciliations.find_line_total_mismatches(
            tables["fct_orders"], tables["fct_order_items"]
        ),
        key=("order_id",),
    ),
    audit(
        "reconcile_captured_revenue",
        lambda tables: reconciliations.find_captured_revenue_mismatches(
            tables["fct_orders"], tables["payments"]
        ),
        key=("currency",),
    ),
    audit(
        "audit_currencies",
        lambda tables: audits.find_currency_violations(*_get_monetary_tables(tables)),
        tally=lambda tables: audits.count_currency_violations(
            *_get_monetary_tables(tables)
        ),
    ),
    audit("audit_pii_columns", _find_gold_pii_columns),
)

CHECKS = {
    "bronze": BRONZE_CHECKS,
    "silver": SILVER_CHECKS,
    "gold": GOLD_RULES + GOLD_AUDITS,
}


def find_check(layer: str, kind: str, table: str = "", column: str = "") -> Check:
    """Look up the check that corresponds to a quality report row."""
    for check in CHECKS[layer]:
        if (check.table, check.kind, check.column) == (table, kind, column):
            return check
    raise LookupError(
        f"{layer} has no {kind} check on table {table!r} and column {column!r}"
    )


def get_silver_checks(source: str, *kinds: str) -> list[Check]:
    """Return the Silver checks of the given kinds for a source table."""
    return [
        check
        for check in SILVER_CHECKS
        if check.table == source and check.kind in kinds
    ]


def row_violation_expr(source: str) -> str:
    """Return a SQL predicate that matches rows violating any row-level Silver check."""
    conditions = [
        check.offends for check in get_silver_checks(source, "not_null", "row_rule")
    ]
    conditions += [
        check.among for check in get_silver_checks(source, "accepted_values")
    ]
    return " OR ".join(f"({condition})" for condition in conditions)
