"""The manifest and its multiproofs against a plain tree built from the whole table."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from barvault.llm import merkle

FIELDS = ["doc_id", "source", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels(hashes):
    out = [hashes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def siblings(tree, idx):
    out = []
    for level in tree[:-1]:
        start = idx // 16 * 16
        out += [h for i, h in enumerate(level[start:start + 16], start) if i != idx]
        idx //= 16
    return out


def expected(rows):
    """Per document: leaf, group root, root and proof hash."""
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([h for _, h in sorted((r[0], leaf(r[:3])) for r in rows if r[1] == g)]) for g in groups}
    top = levels([trees[g][-1][0] for g in groups])
    out = {}
    for g in groups:
        for i, r in enumerate(sorted(r for r in rows if r[1] == g)):
            out[r[0]] = (trees[g][0][i], trees[g][-1][0], top[-1][0], digest(*siblings(trees[g], i), *siblings(top, groups.index(g))))
    return out


def test_proofs_equal_a_plain_tree_and_find_altered_rows(spark, monkeypatch):
    monkeypatch.setattr(merkle, "SEGMENT_BITS", 6)  # Small segments, so that runs have edges inside a tree.
    rng = random.Random(5)
    sources = ["hot"] * 40 + [f"s{i}" for i in range(20)] + ["\u00e9", ""]
    rows = [(i * 3, rng.choice(sources), rng.choice(["", "Word " * rng.randrange(9), "\u4e2d"]) + str(i), "old") for i in range(1500)]
    rows += [(9001, None, "Text", "old"), (9002, "alone", "lower", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, leaf string").repartition(5)
    docs = docs.withColumn("back", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    out = {r.doc_id: r for r in merkle.verify(merkle.build_manifest(docs, FIELDS, "source", "doc_id", {"text": "back"}), "doc_id").collect()}
    assert {k: (r.leaf, r.subroot, r.root, r.proof_sha256) for k, r in out.items()} == expected(rows)
    for doc_id, _, text, _ in rows:
        same = doc_id % 5 != 0 or text == text.lower()
        assert out[doc_id].verified == same == (out[doc_id].folded_root == out[doc_id].root)


def test_odd_rows_and_an_empty_table(spark):
    rows = [(None, None, None), (1, "a", "x" * 200_000), (1, "a", "x" * 200_000), (1, "a", "y"), (2**60 + 1, "a", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = merkle.verify(merkle.build_manifest(docs, FIELDS, "source", "doc_id"), "doc_id").collect()
    assert sorted((r.doc_id or 0, r.leaf) for r in out) == sorted((r[0] or 0, leaf(r)) for r in rows) and all(r.verified for r in out)
    assert merkle.verify(merkle.build_manifest(docs.where("text = 'none'"), FIELDS, "source", "doc_id"), "doc_id").collect() == []


@pytest.mark.parametrize("first,last,width", [(0, 0, 1), (0, 0, 2), (5, 40, 41), (17, 17, 5000), (300, 2000, 4097), (0, 4096, 4097)])
def test_fetched_nodes_are_enough_and_none_can_be_derived(first, last, width):
    fetched = merkle.missing_nodes(first, last, width)
    assert len(fetched) == len(set(fetched))
    known, level = set(range(first, last + 1)), 0
    while width > 1:
        extra = {i for lv, i in fetched if lv == level}
        assert not extra & known
        run = {i for k in known for i in range(k // 16 * 16, min(k // 16 * 16 + 16, width))}
        assert known | extra == run
        known, width, level = {k // 16 for k in known}, (width - 1) // 16 + 1, level + 1
