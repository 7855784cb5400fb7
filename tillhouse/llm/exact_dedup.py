"""Exact deduplication by most-significant-digit radix partitioning.

The deduplication key is a text's length followed by its bytes. Each pass splits every group by the
next chunk (radix digit) of the key and discards singleton groups. Once its keys are exhausted, a
group contains only duplicates. Raw bytes are compared, so a hash collision cannot drop a document.

Most texts are unique after the first chunk, which needs only a few bytes per row, and are never
shuffled. The chunk size then grows geometrically, so long duplicates take only a few passes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    length,
    lit,
    replace,
    struct,
    substr,
    substring,
)

from tillhouse.llm.frames import checkpoint, unique_column_name, with_group_aggregates
from tillhouse.llm.numbered import Numbered
from tillhouse.llm.texts import WHITE_SPACE
from tillhouse.tables import union_all

FIRST_CHUNK_BYTES = 64
CHUNK_GROWTH_FACTOR = 32
MAX_CHUNK_BYTES = 1 << 22


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from `text`, treating null as an empty string."""
    text = coalesce(text, lit(""))
    for character in WHITE_SPACE.decode():
        text = replace(text, lit(character))
    return text


def mark_exact_duplicates(
    documents: DataFrame, first_digit: int = FIRST_CHUNK_BYTES
) -> DataFrame:
    """Group identical texts, ignoring whitespace, and add `keep_id`, `group_size` and `kept`.

    Each group keeps the row with the most code points, breaking ties by smallest `doc_id`, nulls
    last. Exactly one row per group is `kept`, even among fully identical rows. Null, empty and
    blank texts form one group. Texts are compared in full regardless of length. Empty input gives
    empty output, and existing columns with these names are overwritten.
    """
    corpus, prefix_col, duplicates_df = _find_duplicate_groups(documents, first_digit)
    result_col = unique_column_name(documents, "verdict")
    results_df = duplicates_df.select(
        col("row").alias(corpus.number),
        _dedup_result_struct(
            col("best.doc_id"), col("members"), expr("best.row = row")
        ).alias(result_col),
    )
    result = coalesce(
        result_col, _dedup_result_struct(col("doc_id"), lit(1), lit(True))
    )
    return (
        corpus.rows.join(results_df, corpus.number, "left")
        .withColumns({name: result[name] for name in ("keep_id", "group_size", "kept")})
        .drop(corpus.number, prefix_col, result_col)
    )


def without_exact_duplicates(
    documents: DataFrame, first_digit: int = FIRST_CHUNK_BYTES
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, without modifying or shuffling them."""
    corpus, prefix_col, duplicates_df = _find_duplicate_groups(documents, first_digit)
    return corpus.without(duplicates_df.filter("best.row <> row").select("row")).drop(
        prefix_col
    )


def _find_duplicate_groups(
    documents: DataFrame, first_digit: int
) -> tuple[Numbered, str, DataFrame]:
    """Return the numbered corpus, the name of its key prefix column, and the duplicate rows.

    Each duplicate `row` has its group's canonical record (`best`) and size (`members`).
    """
    prefix_col = unique_column_name(documents, "head")
    key = remove_whitespace(col("text")).cast("binary")
    prefix = struct(
        length(key).alias("group"), substring(key, 1, first_digit).alias("digit")
    )
    corpus = Numbered.store(documents.withColumn(prefix_col, prefix))

    candidates_df = checkpoint(
        _split_groups(
            corpus.rows.select(col(corpus.number).alias("row"), f"{prefix_col}.*")
        )
    )
    texts_df = corpus.only(candidates_df.select("row"), "doc_id", "text").select(
        col(corpus.number).alias("row"),
        "doc_id",
        coalesce(length("text"), lit(0)).alias("code_points"),
        substr(key, lit(first_digit + 1)).alias("rest"),
    )
    # A shuffle hash join avoids sorting the texts and gives the same plan for any corpus size.
    duplicates_df = _refine_groups(
        candidates_df.hint("shuffle_hash").join(texts_df, "row"), first_digit
    )

    sort_key = struct(-col("code_points"), isnull("doc_id"), "doc_id", "row")
    ranked_df = with_group_aggregates(
        duplicates_df, ["group"], "row", best=(F.min, sort_key), members=(F.sum, lit(1))
    )
    return corpus, prefix_col, ranked_df


def _split_groups(df: DataFrame) -> DataFrame:
    """Split each `group` by `digit`, use the minimum `row` as the new group ID, and drop singletons."""
    subgroups_df = with_group_aggregates(
        df, ["group", "digit"], "row", first=(F.min, "row"), last=(F.max, "row")
    )
    candidates_df = subgroups_df.filter(col("first") < col("last"))
    return candidates_df.withColumn("group", col("first")).drop(
        "digit", "first", "last"
    )


def _refine_groups(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Compare the remaining key bytes (`rest`) chunk by chunk and return the rows with duplicate keys."""
    df, resolved_dfs = checkpoint(df), []
    while True:
        # All keys in a group have the same length, so they are exhausted in the same pass.
        resolved_dfs.append(df.filter(col("rest") == lit(b"")).drop("rest"))
        df = df.filter(col("rest") != lit(b""))
        if df.isEmpty():
            return union_all(resolved_dfs)
        chunk_bytes = min(chunk_bytes * CHUNK_GROWTH_FACTOR, MAX_CHUNK_BYTES)
        next_chunk_exprs = {
            "digit": substring("rest", 1, chunk_bytes),
            "rest": substr("rest", lit(chunk_bytes + 1)),
        }
        df = checkpoint(_split_groups(df.withColumns(next_chunk_exprs)))


def _dedup_result_struct(
    keep_id: Column, group_size: Column, is_kept: Column
) -> Column:
    return struct(
        keep_id.alias("keep_id"),
        group_size.cast("long").alias("group_size"),
        is_kept.alias("kept"),
    )
