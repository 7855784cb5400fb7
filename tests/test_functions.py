from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal, utc_timestamp
from tillhouse.functions import amounts, dates, text
from tillhouse.functions.stemming import english_stem, get_stem_prefix
from tillhouse.session import create_small_df

# Words and their stems under the English Snowball algorithm, chosen to cover each of its rules.
EXPECTED_STEMS = dict(pair.split(":") for pair in """
    a:a is:is 500ml:500ml café:café caresses:caress ponies:poni ties:tie cried:cri gas:gas gaps:gap
    kiwis:kiwi this:this focus:focus glass:glass feed:feed agreed:agre bled:bled sing:sing
    plastered:plaster motoring:motor conflated:conflat troubled:troubl sized:size hopping:hop
    hoping:hope falling:fall hissing:hiss filing:file failing:fail owed:owe exceedingly:exceed
    happy:happi by:by say:say enjoying:enjoy youth:youth yes:yes relational:relat
    conditional:condit rational:ration hesitancy:hesit digitizer:digit radically:radic
    differently:differ fluently:fluentli analogously:analog predication:predic operator:oper
    feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous formality:formal
    sensitivity:sensit sensibility:sensibl geology:geolog hopelessly:hopeless knightly:knight
    triplicate:triplic formative:format demonstrative:demonstr formalize:formal electricity:electr
    electrical:electr goodness:good revival:reviv allowance:allow inference:infer airliner:airlin
    adjustable:adjust defensible:defens irritant:irrit replacement:replac adjustment:adjust
    dependent:depend adoption:adopt opinion:opinion activate:activ effective:effect
    probate:probat rate:rate cease:ceas controlling:control roll:roll generously:generous
    generate:generat communism:communism arsenal:arsenal skies:sky dying:die news:news early:earli
    innings:inning succeed:succeed succeeding:succeed products:product production:product
    handles:handl travelling:travel washable:washabl consolatory:consolatori knives:knive
    """.split())


def check(spark, schema, expression, cases):
    """Assert the result of `expression` for each `(*inputs, expected)` case."""
    input_df = create_small_df(spark, [case[:-1] for case in cases], schema)
    assert_rows_equal(input_df.withColumn("result", expression), cases)


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    noon = utc_timestamp("2026-01-01 12:00")
    cases = [
        (noon, utc_timestamp("2026-01-01 12:00:01.999999"), 1),
        (noon, utc_timestamp("2026-01-01 11:59:59.999999"), -1),
        (noon, None, None),
    ]
    check(spark, "a timestamp, b timestamp", dates.seconds_between("a", "b"), cases)


def test_dates_are_truncated_to_period_start(spark):
    sunday_df = create_small_df(spark, [(date(2021, 1, 3),)], "day date")
    assert_rows_equal(
        sunday_df.select(dates.explode_periods(col("day"), dates.PERIODS)),
        [("day", date(2021, 1, 3)), ("week", date(2020, 12, 28))]
        + [(period, date(2021, 1, 1)) for period in ("month", "quarter", "year")],
    )
    with pytest.raises(ValueError, match="fortnight"):
        dates.period_start(col("day"), "fortnight")


def test_averages_round_half_away_from_zero_without_double_rounding(spark):
    cases = [
        (D("0.01"), 2, D("0.01")),
        (D("-0.01"), 2, D("-0.01")),
        (D("100.00"), 20_001, D("0.00")),
        (D("99999999999999999999.99"), 10**9, D("100000000000.00")),
        (D("5.00"), 0, None),
    ]
    average = amounts.average_to_cent(col("total"), col("orders"))
    check(spark, "total decimal(38,2), orders bigint", average, cases)


def test_currency_codes_are_exactly_three_uppercase_letters(spark):
    invalid = ["USD\n", "usd", "EURO", " USD", "", "ÉUR", None]
    cases = [("ZZZ", True), *((code, False) for code in invalid)]
    check(spark, "code string", amounts.is_currency_code("code"), cases)


def test_extracts_only_top_level_strings_from_valid_json_objects(spark):
    no_match = [
        None,
        "",
        "null",
        '[{"a":"x"}]',
        '{"a":1}',
        '{"A":"x"}',
        '{"b":{"a":"x"}}',
    ]
    invalid = [
        "{'a':'x'}",
        '{"a":"x"',
        '{"a":"x"} y',
        '{"a":"x"},{}',
        '{"a":"x","b":NaN}',
    ]
    cases = [
        (' {"a":"\\u00e9"} ', "é"),
        ('{"a":"1"}', "1"),
        ('{"b":1,"b":2,"a":"x"}', "x"),
    ]
    field = text.variant_string(text.extract_json_fields("json", ["a"])["a"])
    check(
        spark,
        "json string",
        field,
        cases + [(json, None) for json in no_match + invalid],
    )


def test_json_injection_cannot_escape_the_wrapper(spark):
    suffixes = [
        '],"x":[1',
        '],"ended":true}',
        "]}",
        ",{}]}",
        ',{"a":[',
        '],"found":[{"a":"y"}',
    ]
    field = text.variant_string(text.extract_json_fields("json", ["a"])["a"])
    check(
        spark,
        "json string",
        field,
        [('{"a":"x"}' + suffix, None) for suffix in suffixes],
    )


def test_unparseable_field_does_not_affect_other_fields(spark):
    field = text.variant_string(
        text.extract_json_fields("json", ["brand", "material"])["material"]
    )
    check(
        spark,
        "json string",
        field,
        [('{"brand":{"k":1,"k":2},"material":"oak"}', "oak")],
    )


def test_english_stems(spark):
    check(spark, "word string", english_stem(col("word")), list(EXPECTED_STEMS.items()))


def test_words_start_with_their_stem_prefix():
    assert all(
        word.startswith(get_stem_prefix(stem)) for word, stem in EXPECTED_STEMS.items()
    )
