"""Items entered twice: which titles count as the same."""

from __future__ import annotations

from ratingkit.plans.duplicates import same_titles


def test_case_blanks_and_composed_accents_do_not_matter(spark):
    titles = ["Caf\u00e9 Noir (1999)", " CAFE\u0301\u3000noir\t (1999) ", "Cafe Noir (1999)", "Caf\u00e9 Noir (1998)", "", " \u2003 "]
    titles += ["Noir, Caf\u00e9 (1999)", "caf\u00e9 noir (1999)", None, "Caf\u00e9 Noir! (1999)"]
    catalog = spark.createDataFrame([(20 - i, t) for i, t in enumerate(titles)], "item_id long, title string")
    found = {(r.item_id, r.canonical_id, r.title) for r in same_titles(catalog).collect()}
    assert found == {(20 - i, 13, titles[i]) for i in (0, 1, 7)}
    assert same_titles(catalog.limit(0)).count() == 0
