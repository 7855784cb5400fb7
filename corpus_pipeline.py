"""From raw documents to packed training sequences, in five stages.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and its output
is checkpointed to Parquet before the next stage reads it. The first four stages filter rows and
preserve the input schema; the last returns the pieces that make up the packed sequences.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillhouse import build_session
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.exact_dedup import without_exact_duplicates
from tillhouse.llm.frames import checkpoint, repartition_if_small
from tillhouse.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from tillhouse.llm.near_dedup import without_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.queries import PACKING, default_tokenizer_file, read_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as a corpus language with a score of at least `MIN_LANGUAGE_SCORE`.

    The model is trained on the `lang` column; documents with a null `lang` are still classified.
    Texts that are null, empty or contain no letters are dropped, as are all rows if none is labelled.
    Long texts are not truncated, duplicate rows get the same result, and empty input stays empty.
    """
    docs = repartition_if_small(docs)
    model = train_language_model(docs)
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return _apply_filter(
        docs, lambda df: identify_languages(df, model).filter(is_known)
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id.

    Identical rows are reduced to one. Null, empty and blank texts form a single duplicate group.
    Null ids sort last. Long texts are not truncated, and empty input stays empty.
    """
    return _apply_filter(repartition_if_small(docs), without_exact_duplicates)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard >= 0.75 on five-word shingles).

    Identical rows are reduced to one, and null ids sort last. Null and empty texts never match and
    are kept. Long texts are not truncated, and empty input stays empty.
    """
    return _apply_filter(repartition_if_small(docs), without_near_duplicates)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with an item in the `benchmark` table in `sf_dir`.

    The whole document is dropped because text around a leaked question often reveals the answer.
    Null and empty texts are kept. Long texts are not truncated, duplicate rows get the same result,
    and empty input stays empty.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    is_clean = col("n_hit") == 0
    return _apply_filter(
        repartition_if_small(docs),
        lambda df: find_contamination(df, benchmark).filter(is_clean),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences, returning checksummed pieces.

    A null or empty text yields only the EOS token, and long texts are split. Duplicate rows and
    null ids are packed normally, extra columns are dropped, and empty input yields no pieces.
    """
    pieces = pack_documents(
        repartition_if_small(docs), default_tokenizer_file(), PACKING
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def _apply_filter(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `filter_fn`, aliasing pass-through columns so added columns cannot overwrite them."""
    aliases = [
        name if name in ("doc_id", "text") else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return filter_fn(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
