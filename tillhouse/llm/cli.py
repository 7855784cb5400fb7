"""Run one corpus operator on a Parquet table, and write its result to a new path.

No command replaces or removes anything, and one whose output exists stops before it reads a row.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.chat import expand_prefix_targets
from tillhouse.llm.credentials import find_secrets
from tillhouse.llm.crf import ChainModel
from tillhouse.llm.decontamination import (
    WINDOW_WORDS,
    find_contamination,
    remove_contamination,
)
from tillhouse.llm.exact_dedup import without_exact_duplicates
from tillhouse.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tillhouse.llm.near_dedup import without_near_duplicates
from tillhouse.llm.packing import Packing, assemble_sequences, pack_documents
from tillhouse.llm.pii import PiiTagger, find_pii, train_pii_tagger
from tillhouse.llm.pii_examples import generate_labelled_examples
from tillhouse.llm.quality import score_quality, train_quality_model
from tillhouse.llm.saved_models import load_model, save_model
from tillhouse.llm.sharding import Ring, assign_shards, write_shards
from tillhouse.llm.spans import replace_spans
from tillhouse.session import build_session
from tillhouse.sources.storage import exists


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(arguments)
    spark = build_session()
    if exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    args.run(spark.read.parquet(args.input), args)


def train_language(documents: DataFrame, args: Namespace) -> None:
    """Learn languages from `text` and `lang`, and save the model."""
    save_model(documents.sparkSession, train_language_model(documents), args.output)


def train_quality(documents: DataFrame, args: Namespace) -> None:
    """Learn quality from the documents that have a label, and save the model."""
    spark = documents.sparkSession
    save_model(
        spark,
        train_quality_model(documents, spark.read.parquet(args.labels)),
        args.output,
    )


def train_pii(labelled: DataFrame, args: Namespace) -> None:
    """Learn personal data from short texts with their `spans`, and save the tagger."""
    save_model(labelled.sparkSession, train_pii_tagger(labelled), args.output)


def language(documents: DataFrame, args: Namespace) -> None:
    """Add each document's language as `lang_pred`, with its probability `score`."""
    model = load_model(documents.sparkSession, args.model, LanguageModel)
    _write_scored(identify_languages(documents, model), args)


def quality(documents: DataFrame, args: Namespace) -> None:
    """Add each document's quality as `score`, and that of its lines as `line_scores`."""
    model = load_model(documents.sparkSession, args.model, ChainModel)
    _write_scored(score_quality(documents, model), args)


def redact_pii(documents: DataFrame, args: Namespace) -> None:
    """Replace personal data in every text."""
    spark = documents.sparkSession
    if args.model:
        tagger = load_model(spark, args.model, PiiTagger)
    else:
        tagger = train_pii_tagger(generate_labelled_examples(spark))
    _write_redacted(find_pii(documents, tagger), args)


def redact_secrets(documents: DataFrame, args: Namespace) -> None:
    """Replace keys, tokens and passwords in every text."""
    _write_redacted(find_secrets(documents), args)


def exact_dedup(documents: DataFrame, args: Namespace) -> None:
    """Keep one of each group of texts that are equal but for white space."""
    without_exact_duplicates(documents).write.parquet(args.output)


def near_dedup(documents: DataFrame, args: Namespace) -> None:
    """Keep one of each group of texts that share three quarters of their five-word shingles."""
    without_near_duplicates(documents).write.parquet(args.output)


def decontaminate(documents: DataFrame, args: Namespace) -> None:
    """Drop the documents that quote a benchmark, or cut the quotations out of them."""
    benchmark = documents.sparkSession.read.parquet(args.benchmark)
    found = find_contamination(documents, benchmark, args.window_words)
    clean = (
        remove_contamination(found)
        if args.cut
        else found.filter("n_hit = 0").drop("spans")
    )
    clean.write.parquet(args.output)


def chat(turns: DataFrame, args: Namespace) -> None:
    """Make a training example of every assistant turn in rows of conv_id, turn, role and text."""
    expand_prefix_targets(turns, train_stop=args.train_stop).write.parquet(args.output)


def pack(documents: DataFrame, args: Namespace) -> None:
    """Tokenize documents and pack them into padded sequences of even cost."""
    pieces = pack_documents(
        documents, args.tokenizer, Packing(args.end_id, args.capacity)
    )
    assemble_sequences(pieces, args.capacity, args.pad_id).write.parquet(args.output)


def shard(rows: DataFrame, args: Namespace) -> None:
    """Deal rows into a folder for each shard, with bounded loads."""
    write_shards(
        assign_shards(rows, Ring(args.shards, slack=args.slack), args.key), args.output
    )


def _write_scored(scored: DataFrame, args: Namespace) -> None:
    scored.filter(col("score") >= args.min_score).write.parquet(args.output)


def _write_redacted(found: DataFrame, args: Namespace) -> None:
    redacted = replace_spans(col("text"), col("spans"), args.replacement)
    found.withColumn("text", redacted).drop("spans").write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[DataFrame, Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, parents=shared)
        command.add_argument("input", help="a Parquet table")
        command.add_argument("output", help="a path that does not exist yet")
        command.set_defaults(run=run)
        return command

    scores = ArgumentParser(add_help=False)
    scores.add_argument("--model", required=True, help="a saved model")
    scores.add_argument(
        "--min-score", type=float, default=0.0, help="drop what scores lower"
    )
    redacts = ArgumentParser(add_help=False)
    redacts.add_argument("--replacement", default="[removed]")

    add(train_language)
    add(train_quality).add_argument(
        "--labels", required=True, help="a table of doc_id and quality"
    )
    add(train_pii)
    add(language, scores)
    add(quality, scores)
    add(redact_pii, redacts).add_argument(
        "--model", help="by default, learn the starter table"
    )
    add(redact_secrets, redacts)
    add(exact_dedup)
    add(near_dedup)

    command = add(decontaminate)
    command.add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    command.add_argument("--window-words", type=int, default=WINDOW_WORDS)
    command.add_argument(
        "--cut", action="store_true", help="keep the rest of a document"
    )

    add(chat).add_argument(
        "--train-stop", action="store_true", help="train on the end marker too"
    )

    command = add(pack)
    command.add_argument(
        "--tokenizer", required=True, help="a file of the tokenizers library"
    )
    command.add_argument(
        "--end-id", type=int, required=True, help="the id that ends a document"
    )
    command.add_argument("--pad-id", type=int, default=0)
    command.add_argument("--capacity", type=int, default=Packing.capacity)

    command = add(shard)
    command.add_argument("--shards", type=int, required=True)
    command.add_argument(
        "--slack", type=float, default=Ring.slack, help="share above the mean"
    )
    command.add_argument(
        "--key", nargs="+", default=["doc_id"], help="columns that place a row"
    )
    return parser
