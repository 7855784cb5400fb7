"""Text tokenization and JSON field extraction."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    concat,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    schema_of_variant,
    struct,
    transform,
    when,
)

WORD_PATTERN = r"[\p{L}\p{N}]+"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
# Use a random field name so input data cannot forge the sentinel.
_SENTINEL_FIELD = f"seal_{uuid4().hex}"


def distinct_words(text: Column) -> Column:
    """Tokenize text into distinct lowercase words made of Unicode letters and digits."""
    words = array_distinct(regexp_extract_all(text, lit(WORD_PATTERN), 0))
    return array_distinct(transform(words, lambda word: lower(word)))


def parse_json_object(json_col: str, schema: str) -> Column:
    """Parse JSON into a struct, returning null unless it is exactly one object matching `schema`.

    Spark's parser ignores anything after the first value. To detect this, the input is wrapped in
    an array whose second element must be a sentinel object. Input that has no value or multiple
    values, or that closes the array itself, displaces the sentinel and is rejected.
    """
    envelope = from_json(
        concat(
            lit(f'{{"{_SENTINEL_FIELD}":['),
            json_col,
            lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
        ),
        f"{_SENTINEL_FIELD} array<struct<{schema}, {_SENTINEL_FIELD} boolean>>, unparsed string",
        _STRICT_JSON_OPTIONS,
    )
    # Bind the envelope to a lambda argument so it is parsed once instead of on every reference.
    return transform(array(envelope), _unwrap_single_object)[0]


def _unwrap_single_object(envelope: Column) -> Column:
    elements = envelope[_SENTINEL_FIELD]
    has_valid_sentinel = (array_size(elements) == 2) & get(elements, 1)[_SENTINEL_FIELD]
    return when(
        has_valid_sentinel & envelope["unparsed"].isNull(),
        get(elements, 0).dropFields(_SENTINEL_FIELD),
    )


def extract_json_fields(json_col: str, field_names: Sequence[str]) -> Column:
    """Extract the named top-level fields of a JSON object into a struct of variants.

    Fields are parsed separately so a value that a variant cannot represent does not affect others.
    """
    return struct(
        *(
            parse_json_object(json_col, f"`{name}` variant")[name].alias(name)
            for name in field_names
        )
    )


def variant_string(value: Column) -> Column:
    """Return the decoded text of a variant holding a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
