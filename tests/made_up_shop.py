"""Small synthetic shop datasets for tests; all people, contacts and password hashes are fake.

`generate_valid_shop` builds data that passes every check. `corrupt_shop` injects the data quality
issues seen in real loads. Timestamps come from a coarse grid, so that ties and exact boundary
values are common.
"""

import copy
import json
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse import schemas
from tillhouse.schemas import SOURCES, identity, record_key
from tillhouse.sources.export import export_file

Export = dict[str, list[dict]]

EXPORTED_TABLES = [
    name
    for name in SOURCES
    if name not in ("addresses", "product_images", "inventory", "carriers")
]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.MONEY: pa.decimal128(12, 2),
    schemas.FRACTION: pa.decimal128(4, 3),
}

DAYS = [
    datetime(*day, tzinfo=UTC)
    for day in [
        (2025, 12, 29),
        (2026, 3, 31),
        (2026, 6, 28),
        (2026, 9, 28),
        (2026, 10, 26),
    ]
    + [(2026, 11, 24), (2026, 12, 1), (2026, 12, 13), (2026, 12, 28)]
]
DELAYS = [timedelta(hours=hours) for hours in (0, 0, 0.5, 1, 1.5, 24, 72, 168)]
ONE_MICROSECOND = timedelta(microseconds=1)

EDGE_CASE_VALUES = {
    "bigint": [None, 1, 1, 2, -7, 2**40],
    "int": [None, 0, -3, 1, 2**31 - 1, -(2**31)],
    "string": [
        None,
        "",
        " ",
        "usd",
        "EUR\n",
        "ZZZ",
        "Captured",
        'a, "b"\r\n\\',
        "Ünï 😀",
    ],
    "boolean": [None],
    # The second value falls in an ambiguous local hour in São Paulo (end of DST).
    "timestamp": [
        None,
        datetime(2018, 2, 18, 2, 30, tzinfo=UTC),
        DAYS[6] - ONE_MICROSECOND,
        DAYS[2] + ONE_MICROSECOND,
    ],
    schemas.MONEY: [None, Decimal(0), Decimal("-0.01"), Decimal("9999999999.99")],
    schemas.FRACTION: [None, Decimal("-0.001"), Decimal(1), Decimal("1.001")],
}
EDGE_CASE_JSON = [
    "null",
    "[]",
    '{"brand": 7',
    '{"brand": 7, "size": [1]}',
    '{"color": " "} x',
    "{}",
]
WORDS = (
    "Product products by-product café cafe WATERPROOF steel the handles 軽量".split()
)


def generate_valid_shop(seed: int = 0, num_orders: int = 150) -> Export:
    """Generate a shop dataset that passes all build checks and source verifications."""
    rng = random.Random(seed)
    shop: Export = {name: [] for name in EXPORTED_TABLES}

    def pick_timestamp() -> datetime:
        return rng.choice(DAYS) + rng.choice(DELAYS)

    def make_row(source: str, key: int, **values) -> dict:
        defaults = {"string": None, "boolean": True, "timestamp": pick_timestamp()}
        row = {name: defaults.get(dtype) for name, dtype in SOURCES[source].items()}
        return {**row, record_key(source): key, **values}

    def add_row(source: str, **values) -> dict:
        shop[source].append(make_row(source, len(shop[source]) + 1, **values))
        return shop[source][-1]

    for user_id in range(1, 31):
        add_row(
            "users",
            email=rng.choice(
                [f"u{user_id}@shop.example", f" U{user_id // 2}@Shop.example", "n/a"]
            ),
            phone=rng.choice(
                [f"+999 00-{user_id:04}", f"(999) 00{(user_id + 1) // 2:04}", "123"]
            ),
            password_hash="made-up",
            updated_at=pick_timestamp(),
            deleted_at=rng.choice([None, None, None, pick_timestamp()]),
            addresses=rng.choice(
                [None, [], [make_row("addresses", user_id, city="Town"), None]]
            ),
        )
    for category_id in range(1, 13):
        parent_id = (
            rng.randrange(max(1, category_id - 3), category_id)
            if category_id > 2
            else None
        )
        add_row(
            "categories",
            parent_category_id=parent_id,
            name=f"C{category_id % 9}",
            slug=f"c{category_id}",
        )
    for product_id in range(1, 17):
        images = [
            make_row("product_images", 2 * product_id + i, sort_order=i)
            for i in range(2)
        ]
        add_row(
            "products",
            category_id=rng.randint(1, 12),
            name=f"Thing {product_id % 13}",
            slug=f"p{product_id}",
            description=" ".join(rng.choices(WORDS, k=5)),
            attributes=json.dumps(
                {"brand": rng.choice(["Acmé", " ACMÉ "]), "material": "oak"}
            ),
            product_images=images,
        )
    for variant in range(1, 25):
        add_row(
            "product_variants",
            product_id=variant % 16 + 1,
            sku=f"S{variant}",
            price=Decimal(rng.choice(["5.00", "10.00", "19.99"])),
            currency="USD",
            attributes=rng.choice(['{"size": "M", "color": "Red"}', *EDGE_CASE_JSON]),
        )
        add_row(
            "inventory_movements",
            variant_id=variant,
            quantity_delta=70,
            reason="restock",
        )

    for cart_id in range(1, num_orders // 2):
        owner_id = rng.choice([None, 1, 1, 2, 3])
        status = rng.choice(schemas.CART_STATUSES)
        created_at = add_row(
            "carts", user_id=owner_id, session_token=f"t{cart_id}", status=status
        )["created_at"]
        for variant in rng.sample(range(1, 9), rng.randint(0, 5)):
            add_row("cart_items", cart_id=cart_id, variant_id=variant, qty=2)
            shop["cart_items"][-1]["created_at"] = created_at + rng.choice(DELAYS)

    carriers = [
        make_row("carriers", carrier, name=f"Carrier {carrier}")
        for carrier in (1, 2, 3)
    ]
    for order_id in range(1, num_orders + 1):
        ordered_at = pick_timestamp()
        status = rng.choice([*schemas.ORDER_STATUSES, "delivered", "delivered"])
        currency = rng.choice(["BRL", "BRL", "USD", "EUR"])
        subtotal = Decimal(0)
        for variant in rng.sample(shop["product_variants"], rng.randint(1, 4)):
            qty = rng.randint(1, 3)
            foreign_keys = {"order_id": order_id, "variant_id": variant["variant_id"]}
            price = variant["price"]
            total = variant["price"] * qty
            add_row(
                "order_items",
                **foreign_keys,
                unit_price=price,
                qty=qty,
                discount=0,
                line_total=total,
            )
            add_row(
                "inventory_movements",
                **foreign_keys,
                quantity_delta=-qty,
                reason="sale",
            )
            subtotal += total
        amounts = {"subtotal": subtotal, "discount_total": 0, "shipping_total": 3}
        add_row(
            "orders",
            user_id=rng.choice([1, rng.randint(1, 30), rng.randint(1, 30)]),
            order_number=f"W{order_id}",
            status=status,
            currency=currency,
            **amounts,
            grand_total=subtotal + 3,
            ship_city="Town",
            ship_country_code=currency[:2],
            ordered_at=ordered_at,
            created_at=ordered_at,
        )
        for next_status in [
            *rng.choices(schemas.ORDER_STATUSES, k=rng.randint(0, 3)),
            status,
        ]:
            changed_at = ordered_at + rng.choice(DELAYS)
            add_row(
                "order_status_history",
                order_id=order_id,
                status=next_status,
                changed_at=changed_at,
            )
        payment_statuses = rng.choices(schemas.PAYMENT_STATUSES, k=rng.randint(0, 2))
        for payment_status in payment_statuses + ["captured"] * (
            status not in ("pending", "cancelled")
        ):
            add_row(
                "payments",
                order_id=order_id,
                amount=subtotal + 3,
                currency=currency,
                provider=rng.choice(schemas.PAYMENT_PROVIDERS),
                provider_ref=None if payment_status == "pending" else f"ref{order_id}",
                status=payment_status,
                created_at=ordered_at
                + rng.choice([*DELAYS, -ONE_MICROSECOND, DELAYS[6] + ONE_MICROSECOND]),
            )
        for carrier in rng.sample(carriers, rng.randint(1, 2)) * (
            status == "delivered"
        ):
            shipped_at = ordered_at + rng.choice(DELAYS)
            timestamps = {
                "shipped_at": shipped_at,
                "delivered_at": shipped_at + rng.choice(DELAYS) * 2,
            }
            add_row(
                "shipments",
                order_id=order_id,
                carrier_id=carrier["carrier_id"],
                **timestamps,
            )
            shop["shipments"][-1]["carrier"] = dict(carrier)

    stock = Counter()
    for movement in shop["inventory_movements"]:
        stock[movement["variant_id"]] += movement["quantity_delta"]
    for variant in shop["product_variants"]:
        quantities = {
            "quantity_on_hand": stock[variant["variant_id"]],
            "quantity_reserved": 1,
        }
        variant["inventory"] = make_row(
            "inventory", variant["variant_id"], **quantities
        )
    return shop


def corrupt_shop(shop: Export, rate: float, seed: int = 0) -> Export:
    """Return a copy with about `rate` of values set to edge cases and some events duplicated."""
    rng, shop = random.Random(seed), copy.deepcopy(shop)

    def corrupt_row(source: str, row: dict) -> None:
        for name, dtype in list(SOURCES[source].items())[1:]:
            if rng.random() < rate:
                row[name] = rng.choice(EDGE_CASE_VALUES[dtype])

    for source, rows in shop.items():
        for row in rows:
            corrupt_row(source, row)
            for nested_column in ("addresses", "product_images"):
                for element in filter(None, row.get(nested_column) or []):
                    corrupt_row(nested_column, element)
            if "inventory" in row:
                corrupt_row("inventory", row["inventory"])
            for nested_column in sorted({"inventory", "carrier"} & row.keys()):
                row[nested_column] = None if rng.random() < rate else row[nested_column]
    for source in ("cart_items", "order_items"):
        for row in shop[source]:
            if rng.random() < rate:
                row[record_key(source)] = rng.choice([1, -7])
    for source in ("cart_items", "order_items", "order_status_history", "payments"):
        shop[source] += [row for row in shop[source] if rng.random() < rate]
    return shop


def skewed(shop: Export, seed: int = 0) -> Export:
    """Return a copy where a third of the rows reference the same user, cart, order or variant."""
    rng = random.Random(seed)
    shop = copy.deepcopy(shop)
    for source, rows in shop.items():
        for name in ("user_id", "cart_id", "order_id", "variant_id"):
            if name in SOURCES[source] and (name,) != identity(source):
                for row in rng.sample(rows, len(rows) // 3):
                    row[name] = 1
    return shop


def make_empty_shop() -> Export:
    """Return a shop dataset in which every table is empty."""
    return {name: [] for name in EXPORTED_TABLES}


def write_export(shop: Export, output_dir: Path) -> str:
    """Write the shop's twelve tables as Parquet files and return the output directory."""

    def get_fields(source: str, exclude: str = "") -> list[tuple[str, pa.DataType]]:
        return [
            (n, ARROW_TYPES[dtype])
            for n, dtype in SOURCES[source].items()
            if n != exclude
        ]

    nested_fields = {
        "users": [
            ("addresses", pa.list_(pa.struct(get_fields("addresses", "user_id"))))
        ],
        "products": [
            (
                "product_images",
                pa.list_(pa.struct(get_fields("product_images", "product_id"))),
            )
        ],
        "product_variants": [
            ("inventory", pa.struct(get_fields("inventory", "variant_id")))
        ],
        "shipments": [("carrier", pa.struct(get_fields("carriers", "carrier_id")))],
    }
    output_dir.mkdir(exist_ok=True)
    for source, rows in shop.items():
        columns = get_fields(source) + nested_fields.get(source, [])
        if source == "users":
            columns.insert(2, ("password_hash", pa.string()))
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / export_file(source),
        )
    return str(output_dir)
