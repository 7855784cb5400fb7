"""A small synthetic labelled dataset for bootstrapping a PII tagger.

All names, numbers and addresses are generated from templates. The tagger uses only word shapes and
cue words, so the variety of formats is what matters. Add labelled rows from your own corpus to
cover other formats or kinds of PII.
"""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import create_small_df

NUM_EXAMPLES = 2000

# Template syntax: # is a digit, ^ an uppercase letter, ~ a run of lowercase letters, and |
# separates alternatives. Braces mark the PII span.
PII_TEMPLATES = {
    "name": (
        "Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Dr|Herr|Frau|Mme|Sr.|Sra. {^~ ^~}",
        "Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Mme {^~}",
        "Mr.|Mrs.|Dr. {^~ ^. ^~}",
        "my name is {^~ ^~}",
        "Name:|name: {^~ ^~|^~-^~}",
    ),
    "address": (
        "{#|##|###|#### ^~ Street|Avenue|Road|Lane|Drive|Boulevard|Ave|Rd}",
        "lives|living at {##|###|#### ^~ ^~ Street|Avenue|Road|Lane}",
        "{#|## rue|avenue|boulevard ^~}",
    ),
    "ssn": ("{###-##-####}", "SSN|SSN:|ssn {###-##-####|#########}"),
    "telephone": (
        "{(###) ###-####}",
        "{###-###-####|###.###.####|#-###-###-####}",
        "{+#|+## (###) ###-####}",
        "{+## ##|### ###|#### ####}",
        "{(##) #####-####|####-####}",
        "call|phone|Phone:|Tel.|tel:|fax|mobile {###-####|##########|#####-######}",
        "call|phone|Phone:|Tel.|mobile {###|#### ###|#### ####}",
    ),
    "mailbox": (
        "{~|~.~|~## at ~ dot com|org|net}",
        "{~|~.~|~## [at]|(at) ~ [dot]|(dot) com|org|net|~}",
        "{~|~.~ [at]|(at) ~.~}",
        "{~[at]~.~|~.~[at]~.~|~(at)~.~}",
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    "^~ ^~",
    "^~ ^~ ^~ ^~ ^~ ^~",
    "the ^^^ ^~ ^~ ^~",
    "^^^^ ^^ ^^^^^^",
    "#|##|###|####|#####|#########|##########|################",
    "#|##|###|#### ^~ ~|^~",
    "## ### ####",
    "version|Version #|#.#|#.##.#|#.#.#.####|###.##.###.##",
    "####-##-##|##/##/####|##.##.####|##:##|####-####|###-###|###-#-##-######-#",
    "$#,###.##|##%|#,###,###|(####)|(###)|(#)|+##",
    '~ = "~#~##~###~"',
    "~ at ~|^~ ~",
    "~ at ~ at ~",
    "the|a name|street|road|drive|phone|call|dot|net ~|^~",
    "~ is ^~ ^~",
    "name is ~",
    "~ | ^~ | ^~ |",
)
_FILLERS = "~|~|~|~|~|~|~,|~.|^~|^~|^|^^^|is|at"
_ENDINGS = ("", "", "", "", ".", ",", ";", "!!", "***")


def generate_labelled_examples(
    spark: SparkSession, num_examples: int = NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate `num_examples` sentences as `text` with their PII `spans`. Some contain no PII."""
    rng = Random(seed)
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return create_small_df(
        spark, [_generate_sentence(rng) for _ in range(num_examples)], schema
    )


def _generate_sentence(rng: Random) -> tuple[str, list[dict]]:
    templates = [
        (kind, template) for kind in PII_TEMPLATES for template in PII_TEMPLATES[kind]
    ]
    templates += [("", template) for template in HARD_NEGATIVE_TEMPLATES]
    text, spans = "", []
    for kind, template in rng.sample(templates, rng.randint(1, 2)):
        prefix, suffix = (
            [_FILLERS] * rng.randint(min_words, 3) for min_words in (bool(text), 0)
        )
        phrase = _fill_template(" ".join([*prefix, template.partition("{")[0]]), rng)
        if kind:
            start = len(text) + len(phrase)
            phrase += _fill_template(template.partition("{")[2].rstrip("}"), rng)
            spans.append({"kind": kind, "start": start, "end": len(text) + len(phrase)})
        text += (
            phrase
            + rng.choice(_ENDINGS)
            + _fill_template(" ".join(["", *suffix, ""]), rng)
        )
    return text.rstrip(), spans


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "~":
            return "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 8)))
        return rng.choice("0123456789" if match[0] == "#" else "ABCDEFGHJKLMNPRSTÉ")

    words = [
        word if word == "|" else rng.choice(word.split("|"))
        for word in template.split(" ")
    ]
    return re.sub(r"[#^~]", fill_placeholder, " ".join(words))
