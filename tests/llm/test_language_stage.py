"""Dropping texts without a language, with and without labels to learn from."""

from __future__ import annotations

import pytest

import corpus_pipeline
from shelfwise.llm import language

TEXTS = [("the house and the garden of the king", "en"), ("la casa y el jardín del rey", "es")] * 30
ODD = [("the garden", None), ("el jardín", None), ("123 !?", "en"), ("", None), (None, "es"), ("x", "zz")]


@pytest.mark.parametrize("labelled", [True, False])
def test_texts_with_letters_stay(spark, labelled):
    rows = [(i, text, lang if labelled else None, "kept") for i, (text, lang) in enumerate(TEXTS + ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, language string")
    kept = language.keep_identified(docs, language.fit_language_model(docs)).orderBy("doc_id").collect()
    assert [r.doc_id for r in kept] == [*range(62), 65]
    assert kept[0].asDict().keys() == {"doc_id", "text", "lang", "language"}
    if labelled:
        assert [r.lang for r in kept[-3:]] == ["en", "es", "zz"]
    else:
        assert {r.lang for r in kept} == {None}


def test_only_texts_in_the_wanted_languages_stay(spark):
    english, spanish = ["house", "garden", "king", "bread", "white horse"], ["casa", "huerta", "reina", "mesa", "vaca blanca"]
    rows = [(f"the {a} with the {b} of the town", "en") for a in english for b in english]
    rows += [(f"la {a} con la {b} del pueblo", "es") for a in spanish for b in spanish]
    # Made up: two texts without a label, and one with the label of its site.
    rows += [("the bread of the king", None), ("la mesa de la reina", None), ("la huerta del pueblo con la vaca", "en")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.identified_languages(spark, docs, "").orderBy("doc_id").collect()
    assert [r.doc_id for r in kept] == [*range(25), 50]
    assert {r.lang for r in kept} == {"en"}
    with pytest.raises(ValueError, match="fr"):
        language.keep_identified(docs, language.fit_language_model(docs), languages=["fr"])
