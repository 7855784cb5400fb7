import re

import pytest

from tests.support import (
    assert_rows_equal,
    make_source_df,
    fetch_sql_rows,
    collect_tuples,
)
from tillhouse.analytics import queries
from tillhouse.analytics.search import search_products

PRODUCTS = {
    1: ("Folding chair", "A by-product of STEEL."),
    2: ("Chairs", "It folds; see our other products"),
    3: (None, "filler " * 9_000 + "Café"),
    4: ("cafe folder", None),
    5: (None, None),
}


@pytest.mark.parametrize(
    ("matching", "expected"),
    [
        (
            "exact",
            {
                "product": [1],
                "steel CHAIR": [1],
                "café": [3],
                "chair café": [],
                "?!": [],
            },
        ),
        ("prefix", {"fold": [1, 2, 4], "prod chairs": [2], "caf": [3, 4]}),
        (
            "english",
            {
                "the folded chairs": [1, 2],
                "production": [1, 2],
                "café": [3],
                "of a": [],
            },
        ),
        ("english", {"the": []}),
    ],
)
def test_search_matching_modes(spark, matching, expected):
    products = make_source_df(
        spark,
        "products",
        *(
            {"product_id": key, "name": name, "description": desc}
            for key, (name, desc) in PRODUCTS.items()
        ),
    )
    assert_rows_equal(
        search_products(products, list(expected), matching).drop("name"),
        [
            (query, product_id)
            for query, matches in expected.items()
            for product_id in matches
        ],
    )


def test_stemmed_search_matches_all_word_forms_in_sample_catalog(spark, exports):
    suffixes = "(?:|e|s|es|ed|ing|ion|ions|led|ling)"
    stems_by_query = {
        "product": ["product"],
        "the waterproof handles": ["waterproof", "handl"],
        "folding covers for travelling": ["fold", "cover", "travel"],
    }
    catalog = fetch_sql_rows(
        exports["sample"], "SELECT product_id, name, description FROM products"
    )
    expected = {
        (query, product_id, name)
        for product_id, name, description in catalog
        for query, stems in stems_by_query.items()
        if all(
            re.search(rf"(?i)\b{stem}{suffixes}\b", f"{name} {description}")
            for stem in stems
        )
    }
    assert {query for query, _, _ in expected} == stems_by_query.keys()
    assert (
        set(collect_tuples(queries.product_search_stemmed(spark, exports["sample"])))
        == expected
    )
