"""Queries that run the corpus operators on a data directory and return reports without raw text.

The directory contains `documents`, `benchmark` and `labels` as `<name>.parquet`. Reports hold
digests instead of content, so two runs can be compared without transferring the corpus.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    expr,
    isnotnull,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm import credentials, pii
from tillhouse.llm.chat import parse_turns, extract_target_text
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.exact_dedup import mark_exact_duplicates, remove_whitespace
from tillhouse.llm.frames import checkpoint, repartition_if_small
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.near_dedup import mark_near_duplicates
from tillhouse.llm.packing import Packing, pack_documents
from tillhouse.llm.pii_examples import generate_labelled_examples
from tillhouse.llm.quality import score_quality, train_quality_model
from tillhouse.llm.sharding import Ring, assign_shards
from tillhouse.llm.spans import format_spans, filter_spans_by_kind

NUM_SHARDS = 40
ROW_HEADER_BYTES = 16
MIN_QUALITY_SCORE = 0.7
TOKENIZER_NAME = "word_bpe_49k.json"
PACKING = Packing(end_id=1, capacity=2048)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the default tokenizer for packing, under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from training."""
    documents = _read_documents(spark, data_dir)
    is_held_out = _in_fold(1, folds=3)
    model = train_language_model(documents.filter(~is_held_out))
    return identify_languages(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by row count, co-locating identical texts."""
    content = coalesce("text", lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("long") + ROW_HEADER_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
        xxhash64(content).alias("content"),
    )
    return assign_shards(
        checkpoint(doc_metadata), Ring(NUM_SHARDS), together="content"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys, tokens and passwords detected in each document."""
    findings = credentials.find_secrets(_read_documents(spark, data_dir))
    return _build_span_report(findings, credentials.PATTERN_KINDS)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    digest = sha2(remove_whitespace(col("text")), 256).alias("text_sha256")
    documents = _read_documents(spark, data_dir).select("doc_id", "text", digest)
    return mark_exact_duplicates(documents).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the `held_out` quarter from training."""
    documents = _read_documents(spark, data_dir)
    is_held_out = _in_fold(2, folds=4)
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: contact details, card numbers, names and addresses."""
    tagger = pii.train_pii_tagger(generate_labelled_examples(spark))
    findings = pii.find_pii(_read_documents(spark, data_dir), tagger)
    return _build_span_report(findings, pii.PATTERN_KINDS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest id in its connected component at 75% Jaccard similarity."""
    documents = _read_documents(spark, data_dir).select("doc_id", "text")
    return mark_near_duplicates(documents).select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id <=> component_id").alias("kept"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str = ""
) -> DataFrame:
    """Pack documents into 2048-token sequences and report the placement of each piece."""
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    return pack_documents(
        _read_documents(spark, data_dir), tokenizer_file, PACKING
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def build_chat_report(examples: DataFrame) -> DataFrame:
    """Parse formatted chat examples and report counts and digests per conversation.

    Turns are parsed from the example flagged `is_whole`, so unanswered turns must have been kept.
    """
    turns = when(col("is_whole"), parse_turns(col("text")))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    lane_stats = (
        examples.select(
            "conv_id",
            "lane",
            "example",
            turns.alias("turns"),
            extract_target_text().alias("reply"),
            length("text").alias("characters"),
        )
        .groupBy("conv_id", "lane")
        .agg(
            F.max(array_size("turns")).alias("n_turns"),
            F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
            _concat_ordered("reply", "example").alias("trained"),
            F.sum("characters").alias("characters"),
            count("*").alias("examples"),
        )
    )
    # Hash single-lane conversations before the shuffle, so only multi-lane replies are shuffled.
    is_single_lane = (col("lane") == 0) & isnotnull("turns_sha256")
    hashed_lanes = lane_stats.withColumns(
        {
            "loss_chars": length("trained"),
            "digest": when(is_single_lane, sha2("trained", 256)),
            "trained": when(~is_single_lane, col("trained")),
        }
    )
    multi_lane_digest = sha2(_concat_ordered("trained", "lane"), 256)
    return hashed_lanes.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        coalesce(F.max("digest"), multi_lane_digest).alias("loss_sha256"),
        F.sum("characters").alias("formatted_chars"),
        F.sum("examples").alias("n_examples"),
    )


def _concat_ordered(text_col: str, order_col: str) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_col, text_col)))[text_col], ""
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `folds`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _build_span_report(
    findings: DataFrame, pattern_kinds: tuple[str, ...]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return size(filter_spans_by_kind("spans", kind)).cast("long").alias(f"n_{kind}")

    return findings.select(
        "doc_id",
        *map(count_spans, pattern_kinds),
        sha2(format_spans(filter_spans_by_kind("spans", *pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )
