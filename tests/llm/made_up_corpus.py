"""Synthetic test texts and edge-case rows that every operator must handle."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.session import create_small_df

SYLLABLES = {
    "en": "the th er ing and of wh sh ly ed".split(),
    "de": "sch ung ich ei ü ä der keit tz ver".split(),
    "ru": "при ве т ко мы да ст ов ни я".split(),
}

# Output and internal column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """
    score spans kept shard slot n_hit n_shingles start length group node row rest rows cell task
    _row _size _digit _lane _cell _point _rank _first _buckets _verdict _annotations _earlier a.b
""".split()


def words(random: Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(random.choices(SYLLABLES[lang], k=random.randint(1, 4)))
        for _ in range(count)
    ]


def prose(random: Random, lines: int = 3, lang: str = "en") -> str:
    sentences = (
        " ".join(words(random, random.randint(6, 25), lang)) for _ in range(lines)
    )
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


LONG_TEXT = prose(Random(0), lines=12_000)
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f"),
    (904, "12345 !!!"),
    (905, "Zoë 😀 naïve\x00ÉCOLE İ ſ\n\n日本語"),
    (906, LONG_TEXT),
    (907, "The very same row, and it comes twice."),
    (907, "The very same row, and it comes twice."),
    (None, "A row of the kind that has no id."),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
