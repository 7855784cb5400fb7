"""Run checks, reconciliations and audits directly against an export directory or stored data."""

from collections import ChainMap
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.models.gold import write_gold
from tillhouse.models.silver import view_name
from tillhouse.operators.profiles import count_rows_by_table
from tillhouse.quality import audits, reconciliations, verification
from tillhouse.quality.checks import (
    Check,
    ForeignKeyCheck,
    count_failures,
    with_check_names,
)
from tillhouse.quality.report import check_layer, build_report_df
from tillhouse.quality.rules import GOLD_RULES, SILVER_CHECKS
from tillhouse.schemas import GOLD, LINE_SOURCES, SOURCES, record_key
from tillhouse.session import run_in_parallel, create_small_df
from tillhouse.shop import Origin, Shop, read_tables
from tillhouse.sources.storage import materialize, new_folder, store
from tillhouse.tables import Tables, union_all

_ORDER_SOURCES = ("orders", "order_items", "payments", "shipments")


def quality_report(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return violation counts for all 161 checks. Every layer is checked even if another fails."""
    shop = Shop.open(spark, origin, needs=SOURCES)
    layer_loaders = {
        "bronze": lambda: shop.sources,
        "silver": lambda: shop.silver,
        "gold": lambda: _prepare_gold_for_checks(spark, shop),
    }
    results = run_in_parallel(
        spark,
        lambda layer: check_layer(spark, layer, layer_loaders[layer]()),
        layer_loaders,
    )
    report_df = build_report_df(
        spark,
        (result for layer_results in results.values() for result in layer_results),
    )
    return store(report_df, new_folder(spark, "quality_report"))


def check_gold_rules(spark: SparkSession, origin: Origin) -> DataFrame:
    """Count violations of the star schema's 54 not-null, uniqueness and foreign-key rules."""
    tables = _prepare_gold_for_checks(spark, Shop.open(spark, origin, needs=GOLD))
    counts = count_failures(spark, tables, GOLD_RULES)
    return create_small_df(
        spark,
        [
            (check.table, check.kind, check.column, count)
            for check, count in counts.items()
        ],
        "table_name string, kind string, column_name string, failures bigint",
    )


def check_required_values(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return one row per null value in a required Silver column."""

    def build_select_exprs(check: Check) -> list[str]:
        return [
            f"'{check.column}' AS column_name",
            f"{record_key(check.table)} AS record_id",
        ]

    return _find_silver_violations(spark, origin, "not_null", build_select_exprs)


def check_unique_values(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return duplicate values in Silver columns that must be unique."""

    def build_select_exprs(check: Check) -> list[str]:
        value_expr = f"CAST({check.column} AS string) AS repeated_value"
        return [f"'{check.column}' AS column_name", value_expr, "occurrences"]

    return _find_silver_violations(spark, origin, "unique", build_select_exprs)


def check_relationships(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return orphan records, whose foreign key has no matching parent row."""
    checks = [check for check in SILVER_CHECKS if isinstance(check, ForeignKeyCheck)]
    orphans_df = ForeignKeyCheck.orphan_records(
        Shop.open(spark, origin, SOURCES).silver, checks
    )
    return with_check_names(orphans_df, checks).select(
        "table_name", "column_name", "record_id", "missing_key"
    )


def check_accepted_values(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return statuses, providers and reasons that are not among the accepted values."""

    def build_select_exprs(check: Check) -> list[str]:
        value_expr = f"{check.column} AS rejected_value"
        return [f"'{check.column}' AS column_name", value_expr, "occurrences"]

    return _find_silver_violations(spark, origin, "accepted_values", build_select_exprs)


def check_composite_keys(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return duplicate composite keys in cart lines, order lines and product images."""

    def build_select_exprs(check: Check) -> list[str]:
        first_key, second_key = check.columns
        return [
            f"{first_key} AS first_key",
            f"CAST({second_key} AS bigint) AS second_key",
            "occurrences",
        ]

    return _find_silver_violations(spark, origin, "composite_key", build_select_exprs)


def check_row_rules(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return rows that violate a rule on quantities, amounts, discounts or shipment times."""

    def build_select_exprs(check: Check) -> list[str]:
        variant_expr = "variant_id" if check.table in LINE_SOURCES else "NULL"
        record_id_expr = f"{record_key(check.table)} AS record_id"
        return [record_id_expr, f"CAST({variant_expr} AS bigint) AS variant_id"]

    return _find_silver_violations(spark, origin, "row_rule", build_select_exprs)


def reconcile_order_totals(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return orders whose grand total differs from subtotal minus discount plus shipping."""
    return reconciliations.find_order_total_mismatches(
        *read_tables(spark, origin, "orders")
    )


def reconcile_item_totals(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return orders whose line totals do not reconcile, allowing one cent of rounding per line."""
    tables = read_tables(spark, origin, "orders", "order_items")
    return reconciliations.find_line_total_mismatches(*tables)


def reconcile_captured_revenue(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return currencies whose recognized revenue differs from their captured payments."""
    tables = read_tables(spark, origin, "fct_orders", "payments")
    return reconciliations.find_captured_revenue_mismatches(*tables)


def reconcile_order_payments(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return orders with captured payments that do not sum to the grand total."""
    return reconciliations.find_order_payment_mismatches(
        *read_tables(spark, origin, "fct_orders")
    )


def reconcile_sales_to_ledger(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return missing, duplicate and unmatched sale postings in the inventory ledger."""
    table_names = "orders", "order_items", "payments", "inventory_movements"
    return reconciliations.find_sale_posting_mismatches(
        *read_tables(spark, origin, *table_names)
    )


def audit_currencies(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return malformed currency codes and payments whose currency differs from their order's."""
    tables = read_tables(spark, origin, "fct_orders", "audited_lines", "payments")
    return audits.find_currency_violations(*tables)


def audit_pii_columns(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return likely PII columns. Gold must have none; Silver results show where PII is stored."""
    shop = Shop.open(spark, origin, needs=SOURCES)
    silver_views = {view_name(source): df for source, df in shop.silver.items()}
    return union_all(
        audits.find_pii_columns(tables).select(lit(layer).alias("layer"), "*")
        for layer, tables in (("silver", silver_views), ("gold", shop.gold))
    )


def table_row_counts(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return row counts for the 16 source tables, as a sanity check of a database or load."""
    return count_rows_by_table(Shop.open(spark, origin, needs=SOURCES).sources)


def source_verification_report(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return mismatch counts for the six integrity checks on the operational tables."""
    required_tables = *_ORDER_SOURCES, "inventory", "inventory_movements"
    return verification.verify_sources(
        Shop.open(spark, origin, required_tables).sources
    )


def verify_inventory_ledger(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return variants whose stock on hand differs from the sum of their inventory movements."""
    tables = read_tables(spark, origin, "inventory", "inventory_movements")
    return reconciliations.find_stock_ledger_mismatches(*tables)


def verify_order_completeness(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return orders that are missing line items, a full payment or a shipment."""
    return verification.find_incomplete_orders(
        Shop.open(spark, origin, _ORDER_SOURCES).sources
    )


def verify_status_history(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return orders whose current status does not match their latest status history record."""
    tables = read_tables(spark, origin, "orders", "order_status_history")
    return verification.find_status_history_mismatches(*tables)


def _find_silver_violations(
    spark: SparkSession,
    origin: Origin,
    kind: str,
    build_select_exprs: Callable[[Check], list[str]],
) -> DataFrame:
    """Union the violations of all Silver checks of one kind, projected by `build_select_exprs`."""
    checks = [check for check in SILVER_CHECKS if check.kind == kind]
    silver = Shop.open(spark, origin, needs={check.table for check in checks}).silver
    return union_all(
        check.violations(silver).selectExpr(
            f"'{check.table}' AS table_name", *build_select_exprs(check)
        )
        for check in checks
    )


def _prepare_gold_for_checks(spark: SparkSession, shop: Shop) -> Tables:
    """Return Gold and Silver tables, materializing Gold so checks do not recompute its joins."""
    if shop.has_stored_gold:
        return ChainMap(shop.gold, shop.silver)
    return ChainMap(
        write_gold(spark, shop.silver, lambda _, df: materialize(df)), shop.silver
    )
