"""Load JSON Lines payment extracts, quarantining bad records instead of dropping or failing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, schema_of_variant, transform, when

from tillhouse.functions.text import parse_json_object
from tillhouse.quality.rules import row_violation_expr
from tillhouse.schemas import MONEY, SOURCES, to_ddl
from tillhouse.sources.screened import ValidatedRows, store_screened

_AMOUNT_PATTERN = r"\A-?[0-9]{1,10}(\.[0-9]{1,2}0*)?\z"


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the string column `value` into `outcome`, the payment columns and `raw_line`.

    The outcome is `malformed` if the line does not match the schema (all payment columns are then
    null), `invalid` if it violates a row-level Silver rule, and `loaded` otherwise. Amounts must be
    whole cents in plain decimal notation, quoted or unquoted, and are never rounded.
    """
    raw_payment = parse_json_object(
        "value", to_ddl({**SOURCES["payments"], "amount": "variant"})
    )
    parsed_df = lines_df.withColumn(
        "payment", transform(array(raw_payment), _with_decimal_amount)[0]
    )
    outcome = (
        when(col("payment").isNull(), "malformed")
        .when(expr(row_violation_expr("payments")), "invalid")
        .otherwise("loaded")
    )
    return parsed_df.select("*", "payment.*").select(
        outcome.alias("outcome"),
        *SOURCES["payments"],
        when(outcome != "loaded", col("value")).alias("raw_line"),
    )


def _with_decimal_amount(payment: Column) -> Column:
    """Return the payment with its amount cast to decimal, or null if the cast could be lossy."""
    amount_str = payment["amount"].cast("string")
    # A variant stores plain decimal numbers exactly and all other numbers as doubles.
    is_exact = amount_str.rlike(_AMOUNT_PATTERN) & (
        schema_of_variant(payment["amount"]) != "DOUBLE"
    )
    return when(
        amount_str.isNull() | is_exact,
        payment.withField("amount", amount_str.try_cast(MONEY)),
    )


def load_payment_files(
    spark: SparkSession, input_path: str, output_path: str
) -> ValidatedRows:
    """Load the payment files at `input_path` into `output_path`, which must not exist yet.

    Rejected lines are quarantined with their outcome and raw text so that they can be corrected.
    """
    df = classify_lines(spark.read.text(input_path))
    return store_screened(
        df, col("outcome") != "loaded", output_path, ["outcome", "raw_line"]
    )
