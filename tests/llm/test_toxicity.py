"""Toxic terms of languages outside the written lexicon, on made-up words."""

from __future__ import annotations

from barvault.llm import toxicity


def test_terms_are_learned_for_other_languages(spark):
    # Made-up language: words that start with "grolm" mark the toxic texts.
    rows = [(i, " ".join(f"{'grolm' if i % 3 == 0 and k % 8 == 0 else 'tavi'}{'abcdefgh'[(i + k) % 8]}é" for k in range(40)), int(i % 3 == 0)) for i in range(150)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    out = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert any(r.held_out for r in out.values())
    assert all(out[i].predicted == toxic for i, _, toxic in rows) and out[900].score == out[901].score == 0


def test_written_insults_cover_four_languages():
    # Insults made up for the test.
    matcher = toxicity.build_matcher()
    for text in ["you idiot", "Espèce d'abruti", "Du Arschloch!", "eres un cabrón"]:
        assert toxicity.matches(text, matcher)[0]
