"""Removal of repeated passages against a brute-force scan of every byte string."""

from __future__ import annotations

import random

import pytest

from barvault.llm import repeated_passages as rp


def brute_force(rows, width):
    """Removed byte positions per row, by looking up every string of ``width`` bytes."""
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - width + 1):
            if doc_id is not None:
                first[data[i:i + width]] = min(first.get(data[i:i + width], doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - width + 1):
            if doc_id is not None and first[data[i:i + width]] < doc_id:
                gone.update(range(i, i + width))
        out.append((doc_id, len(data), len(gone), bytes(b for i, b in enumerate(data) if i not in gone)))
    return sorted(out, key=repr)


def made_up_rows():
    """Invented texts that share passages, copies, runs of one letter and rows without text or id."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mü", "ne") for b in ("ri", "sta", "t", "漢")]
    passages = [" ".join(rng.choices(words, k=n)) for n in (9, 15, 40, 200)]
    rows = []
    for i in range(150):
        parts = [" ".join(rng.choices(words, k=rng.randrange(1, 60)))]
        parts += rng.sample(passages, rng.randrange(3))
        rng.shuffle(parts)
        rows.append((i * 7 % 150, " ".join(parts)))
    rows += [(200 + i, "a" * (45 + i)) for i in range(12)] + [(300, None), (301, ""), (302, "short"), (None, passages[2]), (None, None)]
    return rows + rows[:3] + [(0, passages[3]), (400, "x" * 100_000 + passages[3])]


@pytest.mark.parametrize("width", [32, 50])
def test_removed_bytes_equal_brute_force(spark, width):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, segment string").repartition(5)
    out = rp.remove_repeats(docs, width).collect()
    got = sorted(((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in out), key=repr)
    assert got == brute_force(rows, width)


def test_empty_table(spark):
    assert rp.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_windows_are_sorted_by_their_bytes():
    rng = random.Random(3)
    data = bytes(rng.choices(b"ab", k=400)) * 2 + bytes(100)
    at = rp._ranges(rp.np.array([0]), rp.np.array([len(data) - 50 + 1]))
    order, same = rp.sort_windows(data, at, 50)
    windows = [data[p:p + 50] for p in at[order]]
    assert windows == sorted(windows)
    assert [a == b for a, b in zip(windows, windows[1:])] == [a == b for a, b in zip(same, same[1:])]


def test_segments_spread_evenly_over_buckets():
    # Invented random bytes: each range of gram hashes should get its share of the segments.
    data = rp.np.frombuffer(random.Random(1).randbytes(200_000), rp.np.uint8)
    gram = rp.cut_segments(data, rp.np.array([0, len(data)]), 50)[2].astype(float)
    counts = rp.np.histogram(gram, bins=8, range=(0, gram.max()))[0]
    assert counts.max() < 1.3 * counts.min()


def test_only_shared_grams_send_bytes():
    rng = random.Random(2)
    passage = rng.randbytes(120)
    texts = [rng.randbytes(900) + passage, passage + rng.randbytes(900), rng.randbytes(1000)]
    rows = rp.pa.record_batch({"doc_id": [1, 2, 3], "text_key": rp.pa.array([1, 2, 3], rp.pa.int32()), "bytes": texts})
    blobs = [b for packed in rp._grams(50, 1)(iter([rows])) for b in packed["packed"].to_pylist()]
    places = [(r["doc_id"], r["start"]) for found in rp._shared(blobs) for r in found.to_pylist()]
    assert {doc for doc, _ in places} == {1, 2}
    assert all(start > 850 if doc == 1 else start < 120 for doc, start in places)
