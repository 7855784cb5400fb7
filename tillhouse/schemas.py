"""Schemas and allowed column values for the source tables, the lake and the star schema."""

from collections.abc import Mapping

Columns = Mapping[str, str]

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(38,2)"
FRACTION = "decimal(4,3)"

# Allowed values for the status, provider and reason columns.
CART_STATUSES = ("active", "converted", "abandoned")
ORDER_STATUSES = ("pending", "paid", "processing", "shipped", "delivered", "cancelled")
PAYMENT_PROVIDERS = ("card", "paypal", "bank_transfer")
PAYMENT_STATUSES = ("pending", "authorized", "captured", "failed", "refunded")
MOVEMENT_REASONS = ("restock", "sale", "return", "adjustment")

# Sensitive columns that are never ingested from the operational system.
SECRET_COLUMNS = {"users": ("password_hash",)}

# Database-generated columns. They are excluded from the lake and not required by Silver.
GENERATED_COLUMNS = {"products": ("search",)}

# In an export, each of these tables has a small source table nested in its last column.
NESTED_COLUMNS = {
    "users": "addresses",
    "products": "product_images",
    "product_variants": "inventory",
    "shipments": "carrier",
}

# Line-item sources, which have a composite key: the first column plus `variant_id`.
LINE_SOURCES = ("cart_items", "order_items")


def _parse_columns(ddl: str) -> dict[str, str]:
    tokens = ddl.split()
    return {
        name: dtype.rstrip(",")
        for name, dtype in zip(tokens[::2], tokens[1::2], strict=True)
    }


# The 16 operational tables, excluding sensitive columns. The first column is the record key.
SOURCES = {
    "users": _parse_columns("""
        user_id bigint, email string, first_name string, last_name string, company_name string,
        phone string, is_active boolean, created_at timestamp, updated_at timestamp,
        deleted_at timestamp
    """),
    "addresses": _parse_columns("""
        address_id bigint, user_id bigint, label string, line1 string, line2 string, city string,
        region string, postal_code string, country_code string, is_default_shipping boolean,
        is_default_billing boolean, created_at timestamp, updated_at timestamp
    """),
    "categories": _parse_columns("""
        category_id bigint, parent_category_id bigint, name string, slug string,
        description string, created_at timestamp, updated_at timestamp
    """),
    "products": _parse_columns("""
        product_id bigint, category_id bigint, name string, slug string, description string,
        attributes string, is_active boolean, search string, created_at timestamp,
        updated_at timestamp, deleted_at timestamp
    """),
    "product_variants": _parse_columns(f"""
        variant_id bigint, product_id bigint, sku string, name string, price {MONEY},
        currency string, attributes string, is_active boolean, created_at timestamp,
        updated_at timestamp
    """),
    "product_images": _parse_columns("""
        image_id bigint, product_id bigint, url string, alt_text string, sort_order int,
        created_at timestamp
    """),
    "inventory": _parse_columns("""
        variant_id bigint, quantity_on_hand int, quantity_reserved int, updated_at timestamp
    """),
    "carriers": _parse_columns("""
        carrier_id bigint, name string, phone string, created_at timestamp
    """),
    "carts": _parse_columns("""
        cart_id bigint, user_id bigint, session_token string, status string,
        created_at timestamp, updated_at timestamp
    """),
    "cart_items": _parse_columns("""
        cart_id bigint, variant_id bigint, qty int, created_at timestamp, updated_at timestamp
    """),
    "orders": _parse_columns(f"""
        order_id bigint, user_id bigint, order_number string, status string, currency string,
        subtotal {MONEY}, discount_total {MONEY}, shipping_total {MONEY}, grand_total {MONEY},
        ship_name string, ship_line1 string, ship_city string, ship_region string,
        ship_postal_code string, ship_country_code string, ordered_at timestamp,
        created_at timestamp, updated_at timestamp
    """),
    "order_items": _parse_columns(f"""
        order_id bigint, variant_id bigint, product_name string, sku string, unit_price {MONEY},
        qty int, discount {FRACTION}, line_total {MONEY}
    """),
    "order_status_history": _parse_columns("""
        history_id bigint, order_id bigint, status string, note string, changed_at timestamp
    """),
    "payments": _parse_columns(f"""
        payment_id bigint, order_id bigint, amount {MONEY}, currency string, provider string,
        provider_ref string, status string, created_at timestamp
    """),
    "shipments": _parse_columns("""
        shipment_id bigint, order_id bigint, carrier_id bigint, tracking_number string,
        shipped_at timestamp, delivered_at timestamp, created_at timestamp
    """),
    "inventory_movements": _parse_columns("""
        movement_id bigint, variant_id bigint, quantity_delta int, reason string,
        order_id bigint, created_at timestamp
    """),
}

# The lake stores decimals as doubles for compatibility with engines that have no decimal type.
LAKE = {
    table: {
        name: "double" if dtype.startswith("decimal") else dtype
        for name, dtype in columns.items()
        if name not in GENERATED_COLUMNS.get(table, ())
    }
    for table, columns in SOURCES.items()
}

# Star schema contracts: a table is published only if its column names and types match.
GOLD = {
    "dim_customer": _parse_columns("""
        customer_key bigint, is_active boolean, created_at_utc timestamp_ntz, is_deleted boolean
    """),
    "dim_date": _parse_columns("""
        date_key bigint, full_date date, day_of_month int, day_of_week int, week_of_year int,
        month_number int, month_name string, quarter_number int, year_number int
    """),
    "dim_product": _parse_columns(f"""
        product_key bigint, product_id bigint, sku string, product_name string,
        variant_name string, category_id bigint, category_name string, list_price {MONEY},
        currency string, product_is_active boolean, variant_is_active boolean
    """),
    "fct_orders": _parse_columns(f"""
        order_id bigint, date_key bigint, customer_key bigint, order_number string,
        status string, currency string, subtotal {MONEY}, discount_total {MONEY},
        shipping_total {MONEY}, grand_total {MONEY}, recognized_revenue {MONEY_SUM},
        refunded_amount {MONEY_SUM}, payment_count bigint, captured_payment_count bigint,
        refunded_payment_count bigint
    """),
    "fct_order_items": _parse_columns(f"""
        order_id bigint, date_key bigint, customer_key bigint, product_key bigint,
        status string, currency string, has_captured_payment boolean, unit_price {MONEY},
        qty bigint, discount {FRACTION}, line_total {MONEY}
    """),
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def record_key(table: str) -> str:
    """Return a source or Gold table's first column, which identifies records in findings."""
    return next(iter(SOURCES.get(table) or GOLD[table]))


def identity(source: str) -> tuple[str, ...]:
    """Return the key columns that are expected to uniquely identify a source's rows."""
    return (
        (record_key(source), "variant_id")
        if source in LINE_SOURCES
        else (record_key(source),)
    )
