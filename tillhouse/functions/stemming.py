"""The English Snowball ("Porter2") stemmer, implemented as a chain of regex replacements.

Most steps consider only the longest matching suffix. These steps insert a `|` marker before the
suffix, rewrite the suffix if its condition holds, and then remove the marker.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_from_arrays,
    regexp_replace,
    try_element_at,
    when,
)

RewriteRule = tuple[str, str]

# Porter2 exception lists: irregular forms, invariant words that only look inflected, and words
# that are not stemmed further after a plural "s" is removed.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
INVARIANT_WORDS = ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
NOT_VERB_FORMS = "inning outing canning herring earring proceed exceed succeed".split()

# Porter2 suffix tables for steps 2 to 4, mapping each replacement to the suffixes it replaces.
DOUBLE_SUFFIXES = {
    "tion": "tional",
    "ence": "enci",
    "ance": "anci",
    "able": "abli",
    "ent": "entli",
    "ize": "izer ization",
    "ate": "ational ation ator",
    "al": "alism aliti alli",
    "ful": "fulness fulli",
    "ous": "ousli ousness",
    "ive": "iveness iviti",
    "ble": "biliti bli",
    "less": "lessli",
}
DERIVATIONAL_SUFFIXES = {
    "tion": "tional",
    "ate": "ational",
    "al": "alize",
    "ic": "icate iciti ical",
    "": "ful ness",
}
RESIDUAL_SUFFIXES = {
    "": "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize"
}

# A "y" that acts as a consonant is temporarily marked as "Y" during stemming.
_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy]"
_BEFORE_R1 = f"(?>gener|commun|arsen|{_CONSONANT}*+{_VOWEL}++{_CONSONANT})"
_BEFORE_R2 = f"{_BEFORE_R1}{_CONSONANT}*+{_VOWEL}++{_CONSONANT}"
_SHORT_SYLLABLE = f"{_CONSONANT}{_VOWEL}[^aeiouywxY]|^{_VOWEL}{_CONSONANT}"


def _build_step_rules(
    suffixes: Iterable[str], *rewrites: RewriteRule
) -> list[RewriteRule]:
    return [(f"({'|'.join(suffixes)})$", "|$1"), *rewrites, (r"\|", "")]


def _build_suffix_table_rules(
    table: Mapping[str, str], region_prefix: str, **special_cases: RewriteRule
) -> list[RewriteRule]:
    """Build rules that replace suffixes occurring after `region_prefix`.

    Each suffix in `special_cases` specifies its own stem pattern and replacement.
    """
    rules = {
        "|".join(old.split()): (f"{region_prefix}.*", new) for new, old in table.items()
    } | special_cases
    return _build_step_rules(
        rules,
        *(
            (rf"^({stem})\|(?:{old})$", f"$1{new}")
            for old, (stem, new) in rules.items()
        ),
    )


_REWRITE_RULES = (
    (f"(^|{_VOWEL})y", "$1Y"),
    *_build_step_rules(
        ["sses", "ied", "ies", "us", "ss", "s"],
        (r"\|sses$", "ss"),
        (r"(?<=..)\|ie[ds]$", "i"),
        (r"\|ie[ds]$", "ie"),
        (rf"^({_CONSONANT}*+{_VOWEL}.+)\|s$", "$1"),
    ),
    # A trailing `|` marks a stem whose "ed" or "ing" suffix was just removed.
    *_build_step_rules(
        [
            "eed",
            "eedly",
            "ed",
            "edly",
            "ing",
            "ingly",
            *(f"^{word}" for word in NOT_VERB_FORMS),
        ],
        (rf"^({_BEFORE_R1}.*)\|eed(?:ly)?$", "$1ee"),
        (rf"^({_CONSONANT}*+{_VOWEL}.*)\|(?:ed|ing)(?:ly)?$", "$1|"),
        (r"(at|bl|iz)\|$", "$1e"),
        (r"([bdfgmnprt])\1\|$", "$1"),
        (rf"^({_BEFORE_R1})(?<={_SHORT_SYLLABLE})\|$", "$1e"),
    ),
    (f"(?<=.{_CONSONANT})[yY]$", "i"),
    *_build_suffix_table_rules(
        DOUBLE_SUFFIXES,
        _BEFORE_R1,
        ogi=(f"{_BEFORE_R1}.*(?<=l)", "og"),
        li=(f"{_BEFORE_R1}.*(?<=[cdeghkmnrt])", ""),
    ),
    *_build_suffix_table_rules(
        DERIVATIONAL_SUFFIXES, _BEFORE_R1, ative=(f"{_BEFORE_R2}.*", "")
    ),
    *_build_suffix_table_rules(
        RESIDUAL_SUFFIXES, _BEFORE_R2, ion=(f"{_BEFORE_R2}.*(?<=[st])", "")
    ),
    (
        f"^(?:({_BEFORE_R2}.*)(?:e|(?<=l)l)|({_BEFORE_R1}.*)(?<!{_SHORT_SYLLABLE})e)$",
        "$1$2",
    ),
    ("Y", "y"),
)


def english_stem(word: Column) -> Column:
    """Return the stem of a lowercase alphanumeric word."""
    stem = word
    for pattern, replacement in _REWRITE_RULES:
        stem = regexp_replace(stem, pattern, replacement)
    irregular_map = map_from_arrays(
        lit(list(IRREGULAR_STEMS)), lit(list(IRREGULAR_STEMS.values()))
    )
    return coalesce(
        try_element_at(irregular_map, word),
        when(word.isin(*INVARIANT_WORDS), word),
        stem,
    )


def get_stem_prefix(stem: str) -> str:
    """Return a prefix shared by all words with this stem.

    Only the last two letters of a stem can differ from the original word.
    """
    return stem[: max(1, len(stem) - 2)]
