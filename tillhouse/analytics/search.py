"""Full-text search over product names and descriptions in one parallel scan with no shuffle."""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    col,
    concat_ws,
    exists,
    explode,
    forall,
    lit,
    split,
    transform,
    when,
)

from tillhouse.functions.stemming import english_stem, get_stem_prefix
from tillhouse.functions.text import distinct_words
from tillhouse.session import create_small_df

MATCH_MODES = ("exact", "prefix", "english")


def search_products(
    products: DataFrame, queries: Sequence[str], matching: str = "exact"
) -> DataFrame:
    """Return one row per search query and matching product.

    Every query term must appear in the product's name or description, in any order. Matching is
    case-insensitive and accent-sensitive. `matching` controls what a term matches:

    - exact: the same word.
    - prefix: any word that starts with the term.
    - english: any word with the same stem. Stop words are ignored in queries and products.

    A query with no searchable terms returns no rows.
    """
    if matching not in MATCH_MODES:
        raise ValueError(
            f"matching must be one of {', '.join(MATCH_MODES)}, not {matching!r}"
        )

    # Use the same expressions for queries and products to keep tokenization consistent.
    query_tokens = distinct_words(col("text"))
    if matching == "english":
        query_tokens = _stem_words(query_tokens)
    queries_df = create_small_df(
        products.sparkSession, [[query] for query in queries], "text string"
    )
    terms_by_query = {
        query: terms
        for query, terms in queries_df.select("text", query_tokens).collect()
        if terms
    }

    product_tokens = distinct_words(concat_ws(" ", "name", "description"))
    if matching == "english":
        # Stemming is expensive, so filter first: only words with a query stem's prefix can match.
        prefixes = sorted(
            {
                get_stem_prefix(stem)
                for stems in terms_by_query.values()
                for stem in stems
            }
        )
        product_tokens = _stem_words(
            F.filter(
                product_tokens, lambda word: word.rlike(f"^(?:{'|'.join(prefixes)})")
            )
        )

    def matches_term(term: Column) -> Column:
        if matching == "prefix":
            return exists("words", lambda word: word.startswith(term))
        return array_contains("words", term)

    match_exprs = [
        when(forall(lit(terms), matches_term), query)
        for query, terms in terms_by_query.items()
    ]
    matched_queries = array_compact(array(*match_exprs).cast("array<string>"))
    return products.withColumn("words", product_tokens).select(
        explode(matched_queries).alias("search_text"), "product_id", "name"
    )


def _stem_words(words: Column) -> Column:
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    return transform(array_except(words, stop_words), lambda word: english_stem(word))
