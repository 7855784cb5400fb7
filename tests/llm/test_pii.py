"""Tests for PII detection. All names, numbers and addresses are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm.made_up_corpus import EDGE_CASE_ROWS, SYLLABLES, documents, prose
from tillhouse.llm.pii import PATTERN_KINDS, find_pii, train_pii_tagger
from tillhouse.llm.pii_examples import generate_labelled_examples
from tillhouse.llm.spans import replace_spans


@pytest.fixture(scope="module")
def tagger(spark):
    return train_pii_tagger(generate_labelled_examples(spark))


def brute_force(text):
    def is_valid_match(kind, matched_text):
        digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
        luhn_terms = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
        if kind == "card":
            return (
                12 <= len(digits) <= 19
                and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
            )
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    spans = [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_brute_force(spark, tagger):
    rng = Random(1)
    fragments = [
        "a",
        "@b.c",
        "_",
        ".",
        "1.",
        "255.",
        "256",
        ".007",
        "+",
        " ",
        "-",
        "(",
        "4111",
        "90210",
    ]
    rows = [
        (i, "😀٣" + "".join(rng.choices(fragments, k=60))) for i in range(900)
    ] + EDGE_CASE_ROWS
    seen_kinds = set()
    for row in find_pii(documents(spark, rows), tagger).collect():
        pattern_spans = [
            tuple(span) for span in row.spans if span.kind in PATTERN_KINDS
        ]
        assert pattern_spans == brute_force(row.text or "")
        seen_kinds |= {kind for kind, _, _ in pattern_spans}
    assert seen_kinds == set(PATTERN_KINDS)


def test_long_character_runs_take_linear_time(spark, tagger):
    rows = [
        (1, "a" * 400_000 + " b@c.d"),
        (2, "7" * 400_000 + ".1.1 " + "0" * 5000 + ".1.1.1"),
    ]
    results = find_pii(documents(spark, rows), tagger).orderBy("doc_id").collect()
    assert [[span.kind for span in row.spans] for row in results] == [["email"], ["ip"]]


def test_exact_span_precision_and_recall_on_held_out_data(spark, tagger):
    held_out = generate_labelled_examples(spark, 600, seed=1).toArrow()
    expected = {
        (i, tuple(span.values()))
        for i, spans in enumerate(held_out["spans"].to_pylist())
        for span in spans
    }
    predicted = set(tagger.spans(held_out["text"].combine_chunks()))
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_tagger_detects_contextual_pii_missed_by_patterns(spark, tagger):
    expected = {
        "😀 Ask Dr. Élise Okafor, she knows.": "😀 Ask Dr. #, she knows.",
        "Hello, my name is Ada Quill and I live at 12 Harbour Road.": (
            "Hello, my name is # and I live at #."
        ),
        "Ring (202) 555-0143 or +1 (202) 555-0188 today": "Ring # or # today",
        "It was 078-05-1120 then.\nWrite to ada at example dot org now": (
            "It was # then.\nWrite to # now"
        ),
        "+4111 1111 1111 116@10.0.0.1 overlaps": "# overlaps",
    }
    result_df = find_pii(documents(spark, enumerate(expected)), tagger)
    redacted = replace_spans(col("text"), col("spans"), "#")
    assert dict(result_df.select("text", redacted).collect()) == expected


def test_clean_text_has_no_false_positives(spark, tagger):
    rng = Random(2)
    texts = [prose(rng, 30, lang) for lang in list(SYLLABLES) * 30]
    texts += [
        "Under the Apache License, Version 2.0.",
        "On 2024-05-17 at noon, 1,200 met in New York.",
    ]
    result_df = find_pii(documents(spark, enumerate(texts)), tagger)
    assert result_df.filter("size(spans) > 0").isEmpty()


def test_tagger_trained_on_empty_input_adds_no_spans(spark):
    tagger = train_pii_tagger(generate_labelled_examples(spark, 0))
    result = find_pii(documents(spark, [(1, "Mr. Quill, a@b.c")]), tagger).first()
    assert result.spans == [("email", 11, 16)]
