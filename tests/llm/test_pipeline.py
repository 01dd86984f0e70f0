"""The corpus pipeline and the quality scorer on small made-up tables whose outcome is known."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

import corpus_pipeline
from barvault.llm import near_dedup, quality


def _tables(spark, root):
    # Invented texts: good ones are plain words, bad ones are symbols and shouting.
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(400)]
    good = [" ".join(rng.choices(words, k=80)) for _ in range(60)]
    bad = [" ".join(rng.choices(["$$$", "BUY", "|", "!!!", "WIN", "##"], k=80)) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=15))
    docs = [(i, t) for i, t in enumerate(good + bad)]
    docs += [(200, good[0].replace(" ", "  ", 1)), (201, good[1] + " end"), (202, good[2][:300] + " " + passage), (203, None), (204, "")]
    spark.createDataFrame([(i, t, "a", "en", len(t or "")) for i, t in docs], "doc_id long, text string, source string, lang string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    _tables(spark, tmp_path)
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Of the spaced copy and its original the longer text stays; of near copies the smaller id.
    assert kept - {203, 204} == set(range(1, 60)) | {200}


def test_looped_text_scores_below_the_text_it_repeats():
    # The words are made up; a loop of twelve of them stands for keyword spam.
    rng = np.random.Generator(np.random.PCG64(2))
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts = [" ".join(rng.choice(words, 120)) for _ in range(320)]
    vectors = quality._INDEX
    pools = lambda rows: np.stack([quality.pool(t, vectors, {}) for t in rows]).astype(float)
    model = quality.fit_network(np.concatenate([pools(texts[:300]), pools([quality.looped(t) for t in texts[:300]])]), np.repeat([1.0, 0.0], 300))
    score = lambda rows: quality._logits(model, pools(rows))
    assert score(texts[300:]).min() > 0 > score([quality.looped(t) for t in texts[300:]]).max()


def test_sketches_estimate_similarity_of_small_and_large_sets():
    rng = np.random.Generator(np.random.PCG64(5))
    for size in (5, 50, 500, 5000):
        ids = rng.integers(0, 2**63, 10 * size, dtype=np.uint64)
        a, b = np.sort(ids[:9 * size]), np.sort(ids[size:])
        assert abs(near_dedup.estimate(near_dedup.sketch(a), near_dedup.sketch(b)) - 0.8) < near_dedup.ESTIMATE_SLACK
    assert near_dedup.estimate(near_dedup.sketch(a[:1]), near_dedup.sketch(a[:1])) == 1.0


def test_training_rows_may_lack_text():
    rows = pd.DataFrame({"text": [None, "", "plain words " * 60], "label": [1, 1, 1]})
    out = next(quality._pools(quality._INDEX.tobytes())(iter([rows])))
    assert out["label"].tolist() == [1, 1, 1, 0]
