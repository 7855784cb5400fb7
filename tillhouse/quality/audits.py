"""Audits for currency violations and for column names that suggest PII."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnotnull, lit, when

from tillhouse.functions.amounts import is_currency_code
from tillhouse.operators.skew import find_hot_keys, repeat_rows
from tillhouse.session import create_small_df
from tillhouse.tables import Tables

# Column name keywords that indicate direct PII, by PII type. The first matching type is used.
PII_KEYWORDS = {
    "name": ("name",),
    "email": ("email", "e_mail"),
    "phone": ("phone", "telephone", "mobile"),
    "address": ("address", "street", "postal_code", "zip_code"),
    "password_hash": ("password_hash",),
}
# Exact-name overrides: PII columns that match no keyword, and non-PII columns that match one.
PII_COLUMNS = {"username": "name"}
NON_PII_COLUMNS = ("product_name", "variant_name", "category_name", "month_name")


def find_currency_violations(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return records whose currency code is malformed or differs from their order's currency.

    A record can violate both rules, and duplicates are each reported. Orders and lines may be fact
    or source tables. A source line is checked only if its order exists, and inherits its currency.
    """
    records = _count_order_lines(lines).unionByName(
        payments.selectExpr(
            "'stg_payments' AS relation",
            "payment_id",
            "order_id",
            "currency",
            "1L AS count",
        ),
        allowMissingColumns=True,
    )
    joined = find_hot_keys(payments, ["order_id"]).lookup(
        records, _select_order_currencies(orders), "left"
    )
    violations = _explode_violations(
        joined, orders, "currency" in lines.columns
    ).selectExpr(
        "violation",
        "relation AS source_relation",
        "CAST(if(relation = 'stg_payments', payment_id, order_id) AS string) AS record_id",
        "currency",
        "count",
    )
    return repeat_rows(violations, "count")


def count_currency_violations(
    orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return aggregated `failures` that sum to the row count of `find_currency_violations`."""
    payment_counts = payments.groupBy(
        lit("stg_payments").alias("relation"), "order_id", "currency"
    ).count()
    records = _count_order_lines(lines).unionByName(
        payment_counts, allowMissingColumns=True
    )
    joined = records.join(_select_order_currencies(orders), "order_id", "left")
    return _explode_violations(joined, orders, "currency" in lines.columns).selectExpr(
        "count AS failures"
    )


def _count_order_lines(lines: DataFrame) -> DataFrame:
    """Pre-aggregate lines that would be reported identically, before the join to orders."""
    group_cols = [name for name in ("order_id", "currency") if name in lines.columns]
    return (
        lines.groupBy(*group_cols)
        .count()
        .withColumn("relation", lit("fct_order_items"))
    )


def _select_order_currencies(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(
        "order_id", "currency AS order_currency", "true AS has_order"
    )


def _explode_violations(
    records: DataFrame, orders: DataFrame, lines_have_currency: bool
) -> DataFrame:
    """Return one row per `violation` for each order and each record joined to its order."""
    is_line = col("relation") == "fct_order_items"
    if not lines_have_currency:
        effective_currency = when(is_line, col("order_currency")).otherwise(
            col("currency")
        )
        records = records.filter(~is_line | col("has_order")).withColumn(
            "currency", effective_currency
        )
    order_records = orders.selectExpr(
        "'fct_orders' AS relation", "order_id", "currency", "1L AS count"
    )
    mismatch = when(is_line, "item_order_currency_mismatch")
    violations = array(
        when(~is_currency_code("currency"), "invalid_currency_code"),
        when(
            expr("currency <> order_currency"),
            mismatch.otherwise("payment_order_currency_mismatch"),
        ),
    )
    return (
        records.unionByName(order_records, allowMissingColumns=True)
        .withColumn("violation", explode(violations))
        .filter(isnotnull("violation"))
    )


def classify_pii_column(
    column: str,
    keywords: Mapping[str, Sequence[str]] = PII_KEYWORDS,
    allowlist: Collection[str] = NON_PII_COLUMNS,
) -> str | None:
    """Return the PII type that a column name suggests, or None. Matching is case-insensitive."""
    name = column.lower()
    if name in allowlist:
        return None
    for pii_type, candidates in keywords.items():
        if any(f"_{keyword}_" in f"_{name}_" for keyword in candidates):
            return pii_type
    return PII_COLUMNS.get(name)


def find_pii_columns(
    tables: Tables,
    keywords: Mapping[str, Sequence[str]] = PII_KEYWORDS,
    allowlist: Collection[str] = NON_PII_COLUMNS,
) -> DataFrame:
    """Return the columns in one or more tables whose names suggest PII. No data is read."""
    pii_columns = [
        (table, column, pii_type)
        for table, df in tables.items()
        for column in df.columns
        if (pii_type := classify_pii_column(column, keywords, allowlist))
    ]
    spark = next(iter(tables.values())).sparkSession
    return create_small_df(
        spark, pii_columns, "table_name string, column_name string, pii_type string"
    )
