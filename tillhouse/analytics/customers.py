"""Customer RFM scoring, cohort retention and identity resolution. Results contain no PII."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    regexp_replace,
    trim,
    trunc,
    unix_date,
    when,
)

from tillhouse.analytics.metrics import paid_orders
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.sequences import Sequences
from tillhouse.schemas import MONEY_SUM
from tillhouse.sources.storage import materialize

MAX_RFM_SCORE = 5
MIN_PHONE_DIGITS = 7


def compute_rfm_scores(order_facts: DataFrame) -> DataFrame:
    """Score each paying customer per currency from 1 to 5 on recency, frequency and monetary value.

    A score is the customer's quintile within the currency, based on how many customers have a
    strictly lower value. Scores are computed per distinct value, so ties add no extra work.
    """
    customers = materialize(
        paid_orders(order_facts)
        .dropna(subset=["customer_key", "currency", "date_key"])
        .groupBy("customer_key", "currency")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            count("*").alias("paid_orders"),
            F.sum("recognized_revenue").alias("lifetime_revenue"),
        )
    )
    measures = {
        "recency_score": unix_date("last_order_date").cast(MONEY_SUM),
        "frequency_score": col("paid_orders").cast(MONEY_SUM),
        "value_score": col("lifetime_revenue"),
    }
    histogram = materialize(
        customers.withColumns(measures)
        .unpivot("currency", list(measures), "measure", "value")
        .groupBy("currency", "measure", "value")
        .agg(count("*").alias("tied"))
    )
    scores = materialize(
        Sequences.of(histogram, ["currency", "measure"], ["value"])
        .total(everyone="tied")
        .running_sum(no_better="tied")
        .rows()
        .withColumn(
            "score", expr(f"int(1 + {MAX_RFM_SCORE} * (no_better - tied) div everyone)")
        )
        .select("currency", "measure", "value", "score")
    )
    for name, value in measures.items():
        score_lookup = scores.filter(col("measure") == name).select(
            "currency", "value", col("score").alias(name)
        )
        customers = lookup(
            customers.withColumn("value", value), score_lookup, ["currency", "value"]
        )
    return customers.drop("value")


def compute_cohort_retention(order_facts: DataFrame) -> DataFrame:
    """Compute the share of each monthly first-purchase cohort with a paid order in later months."""
    active_months = (
        paid_orders(order_facts)
        .dropna(subset=["customer_key", "date_key"])
        .select("customer_key", trunc("order_date", "month").alias("month"))
        .distinct()
    )
    # In both windows, each partition has at most one row per calendar month.
    first_month = F.min("month").over(Window.partitionBy("customer_key"))
    months_since = expr(
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def cluster_duplicate_accounts(users: DataFrame) -> DataFrame:
    """Cluster accounts that share an email address or phone number, directly or transitively.

    For each contact, accounts are linked to the lowest user ID rather than pairwise, so the
    number of edges grows linearly with the number of accounts sharing that contact.
    """
    email = lower(trim("email"))
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    # Emails contain an @ and phone numbers do not, so their keys cannot collide.
    contact_keys = array(
        when(col("email").contains("@"), email),
        when(length(phone_digits) >= MIN_PHONE_DIGITS, phone_digits),
    )
    contacts = users.select(
        col("user_id").alias("a"), explode(contact_keys).alias("contact")
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("a").alias("b"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    edges = lookup(contacts, shared_contacts, "contact").filter(col("a") != col("b"))
    clusters = connected_components(edges).withColumnRenamed("node", "user_id")
    return users.join(clusters, "user_id", "left").select(
        col("user_id").alias("customer_key"),
        coalesce("component", "user_id").alias("master_customer_key"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
