"""Cart conversion funnel and abandoned cart recovery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    isnull,
    struct,
    try_divide,
    unix_micros,
    when,
)

from tillhouse.functions.amounts import or_zero, unit_sum
from tillhouse.functions.dates import MICROS_PER_HOUR, micros_between, utc_month
from tillhouse.operators.joins import lookup
from tillhouse.operators.sequences import Sequences
from tillhouse.sources.storage import materialize

RECOVERY_WINDOW_HOURS = 168


def compute_conversion_funnel(carts: DataFrame, cart_items: DataFrame) -> DataFrame:
    """Count created, non-empty, converted and abandoned carts by month and guest status."""
    cart_units = (
        cart_items.filter("qty > 0").groupBy("cart_id").agg(F.sum("qty").alias("units"))
    )
    has_items = col("units").isNotNull()
    is_converted = has_items & (col("status") == "converted")
    is_abandoned = has_items & (col("status") == "abandoned")
    closed_count = col("converted_carts") + col("abandoned_carts")
    return (
        carts.join(cart_units, "cart_id", "left")
        .groupBy(
            utc_month("created_at").alias("cart_month"),
            isnull("user_id").alias("is_guest"),
        )
        .agg(
            count("*").alias("cart_count"),
            count_if(has_items).alias("filled_carts"),
            count_if(is_converted).alias("converted_carts"),
            count_if(is_abandoned).alias("abandoned_carts"),
            unit_sum("units", is_abandoned).alias("abandoned_units"),
        )
        .withColumn("conversion_rate", try_divide("converted_carts", closed_count))
    )


def find_recovered_carts(
    carts: DataFrame,
    cart_items: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    window_hours: int = RECOVERY_WINDOW_HOURS,
) -> DataFrame:
    """Match each abandoned cart to its user's next order sharing a variant within `window_hours`.

    Joining carts to orders on user would be quadratic for very active users. Instead, both are
    unioned into a timeline per user and variant, and each cart row looks up only the next order.
    The earliest of those orders is also the next order for every variant it shares with the cart.
    """
    abandoned_carts = (
        carts.filter(col("status") == "abandoned")
        .select("cart_id", "user_id", col("updated_at").alias("at"))
        .dropna()
    )
    cart_events = lookup(
        cart_items.select("cart_id", "variant_id").dropna(), abandoned_carts, "cart_id"
    )
    user_orders = orders.select(
        "order_id", "user_id", col("ordered_at").alias("at")
    ).dropna()
    candidate_orders = _prefilter_orders_by_time_bucket(
        user_orders, abandoned_carts, window_hours
    )
    order_events = lookup(
        order_items.select("order_id", "variant_id").dropna(),
        candidate_orders,
        "order_id",
    )
    timeline = materialize(
        cart_events.unionByName(order_events, allowMissingColumns=True).distinct()
    )

    # Orders have a null cart_id and nulls sort first, so an order at the cart's timestamp is skipped.
    order_struct = when(
        isnotnull("order_id"), struct(col("at").alias("ordered_at"), "order_id")
    )
    is_in_window = (
        micros_between("at", "next_order.ordered_at") <= window_hours * MICROS_PER_HOUR
    )
    per_order = (
        Sequences.of(timeline, ["user_id", "variant_id"], ["at", "cart_id", "order_id"])
        .following(next_order=order_struct)
        .rows()
        .filter(isnotnull("cart_id"))
        .select("cart_id", when(is_in_window, col("next_order")).alias("next_order"))
        .groupBy("cart_id", "next_order.ordered_at", "next_order.order_id")
        .agg(count("*").alias("shared_variants"))
    )
    recovery_struct = struct("ordered_at", "order_id", "shared_variants")
    per_cart = (
        per_order.groupBy("cart_id")
        .agg(
            F.sum("shared_variants").alias("cart_variants"),
            F.min(when(isnotnull("order_id"), recovery_struct)).alias("first"),
        )
        .select("cart_id", "cart_variants", "first.*")
    )
    return abandoned_carts.join(per_cart, "cart_id", "left").select(
        "cart_id",
        "user_id",
        or_zero("cart_variants"),
        "order_id",
        "ordered_at",
        or_zero("shared_variants"),
    )


def _prefilter_orders_by_time_bucket(
    orders: DataFrame, carts: DataFrame, hours: int
) -> DataFrame:
    """Keep the few orders whose user has a cart in the same or the previous time bucket."""
    bucket = floor(unix_micros("at") / (hours * MICROS_PER_HOUR))
    cart_buckets = carts.select(
        "user_id", explode(array(bucket, bucket + 1)).alias("stretch")
    )
    bucketed_orders = orders.withColumn("stretch", bucket)
    return lookup(
        bucketed_orders, cart_buckets.distinct(), ["user_id", "stretch"], "semi"
    ).drop("stretch")
