"""Corpus operators against brute force and round trips on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import re
import time

import pytest
from pyspark.sql import functions as F

from barvault.llm import decontamination, exact_dedup, html_text, licenses, mixing, near_dedup, pseudonyms, toxicity

SCHEMA = "doc_id long, text string, source string, size string"
BASE = " ".join(f"w{i}" for i in range(60))
ROWS = [
    (1, BASE, "a", "x"), (2, BASE + " ", "a", "x"), (3, BASE.replace("w30", "other"), "b", None), (4, None, None, None),
    (5, "", "b", "x"), (6, " ".join(f"v{i}" for i in range(5000)), "b", "x"), (7, "one", "a", "x"), (7, "one", "a", "x"),
    (None, "no id here", "a", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_copies_keep_the_longest_text(docs):
    out = by_id(exact_dedup.exact_groups(docs))
    assert (out[1].keep_id, out[1].group_size, out[2].kept) == (2, 2, True)
    assert out[4].keep_id == 4 and out[5].keep_id == 4
    assert sorted(r.doc_id for r in exact_dedup.drop_exact_copies(docs).where("doc_id is not null").collect()) == [2, 3, 4, 6, 7]


def test_different_texts_under_null_or_repeated_ids_are_judged_alone(spark):
    leak = " ".join(f"q{i}" for i in range(12))
    rows = [(None, "first text"), (None, "second text"), (None, "second  text"), (None, leak), (7, "third text"), (7, "fourth text"), (7, leak + " more"), (7, "third text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = [(7, "fourth text"), (7, "third text"), (None, "first text"), (None, "second  text")]
    unique = exact_dedup.drop_exact_copies(docs)
    assert sorted(map(tuple, unique.collect()), key=str) == sorted([*clean, (None, leak), (7, leak + " more")], key=str)
    items = spark.createDataFrame([(1, leak)], "item_id long, text string")
    assert sorted(map(tuple, decontamination.drop_contaminated(unique, items).collect()), key=str) == sorted(clean, key=str)


def test_cuckoo_index_grows_and_deletes():
    index = exact_dedup.CuckooIndex(buckets=2)
    digests = [f"{i * 2654435761 % 2**64:016x}" for i in range(1, 3000)]
    for d in digests:
        index.insert(d, [d])
    assert all(index.get(d) == [d] for d in digests)
    assert index.delete(digests[0]) and index.get(digests[0]) is None and not index.delete(digests[0])
    assert all(index.get(d) == [d] for d in digests[1:])


def test_near_copies_link_and_odd_rows_stay_alone(docs):
    out = by_id(near_dedup.near_groups(docs, shingle_words=2))
    assert out[1].component_id == out[2].component_id == out[3].component_id == 1
    assert (out[4].n_shingles, out[4].component_id, out[5].kept, out[6].n_shingles) == (0, 4, True, 4999)


def test_near_copies_under_null_or_repeated_ids_leave_other_texts(spark):
    other = " ".join(f"u{i}" for i in range(60))
    rows = [(1, BASE), (7, BASE + " end"), (7, "another text"), (None, BASE + " stop"), (None, other), (None, other + " end")]
    out = near_dedup.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert {(1, BASE), (7, "another text")} < set(map(tuple, out)) and len(out) == 3
    assert [r.text[:3] for r in out if r.doc_id is None] == ["u0 "]


def test_mix_meets_targets_and_reruns_agree(spark):
    rows = [(i, " ".join(["word"] * (5 + i * 7 % 90)), "abcd"[i % 4] if i % 11 else None, "old") for i in range(800)]
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = (sorted(map(tuple, mixing.mix(docs).select("doc_id", "taken").collect())) for _ in range(2))
    assert first == again
    out = mixing.mix(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()
    assert sum(r.target for r in out) == pytest.approx(1.5 * sum(r["size"] for r in out))
    assert all(abs(r.taken - r.target) <= 0.01 * r.target for r in out)


def test_benchmark_passages_are_found(spark, docs):
    items = spark.createDataFrame([(10, " ".join(f"w{i}" for i in range(5, 20))), (11, "One"), (12, None)], "item_id long, text string")
    out = by_id(decontamination.find_leaks(docs, items))
    assert (out[1].n_hit, out[1].n_items, out[7].n_hit, out[6].n_hit, out[4].n_words) == (15, 1, 1, 0, 0)


def test_leaks_of_every_length_and_place_equal_brute_force(spark):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {n: " ".join(f"i{n}x{k}é" for k in range(n)) for n in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 23)}
    texts = [" ".join(["pad"] * before + [items[n].replace("i", "I").replace(" ", "\x00_\x7f") + ", pad" * after])
             for n in items for before in range(7) for after in (0, 3)]
    texts += [" ".join(items[23].split()[a:b]) for a in range(0, 14, 3) for b in (a + 9, a + 10, a + 12)] + ["\U0001f600 \x80`{@[/:", " ".join(items.values())]
    out = by_id(decontamination.find_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string")))
    for i, text in enumerate(texts):
        found, hit, held = words.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text)), set(), set()
        for n, item in items.items():
            item, size = item.split(), min(n, 10)
            windows = [item[k:k + size] for k in range(n - size + 1)]
            starts = [k for k in range(len(found) - size + 1) if found[k:k + size] in windows]
            hit.update(k + j for k in starts for j in range(size))
            held.update([str(n)] if starts else [])
        digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        assert (out[i].n_words, out[i].n_hit, out[i].n_items, out[i].items_sha256) == (len(found), len(hit), len(held), digest), text


def test_leaks_in_a_very_long_text_take_time_in_proportion(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(400_000)))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(777, 790)))], "item_id long, text string")
    start = time.monotonic()
    row = decontamination.find_leaks(docs, items).drop("spans").first()
    assert (row.n_words, row.n_hit, row.n_items) == (400_000, 13, 1)
    assert time.monotonic() - start < 60


def test_license_statements(spark):
    text = "Made-up notice: Licensed under CC BY-NC 4.0. All rights reserved. The Apache License, Version 2.0"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].n_base, row[0].first_word, row[0].base_labels) == (2, 5, "cc-by,reserved")
    assert row[0].labels == "apache-2.0,cc-by,cc-by-nc-4.0,reserved" and (row[1].n_words, row[1].labels) == (0, "")


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up values: a test card number, an address and a date.
    text = "pay 4111111111111111 from 10.0.0.7 on 2020-02-29, again 4111111111111111"
    out = pseudonyms.pseudonymise(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), "k").orderBy("doc_id").collect()
    words = out[0].text.split(" ")
    digits = [int(c) for c in words[1]][::-1]
    assert words[1] == words[-1] != "4111111111111111" and out[0].n_replaced == 4 and out[1].text is None
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    numbers = spark.range(184 * 397).select(pseudonyms.permute_number(F.col("id"), 184, 397, "k").alias("n"))
    assert numbers.distinct().count() == 184 * 397


def test_main_text_and_toxic_words():
    page = "<body><nav><a href=x>Menu</a></nav><div class=ad>Buy</div><article><h1>Title</h1><p>One &amp; two,\n three<p>Four</article><div id=comments><p>Hi</div></body>"
    assert html_text.main_text(page) == "Title\nOne & two, three\nFour" and html_text.main_text(None) == ""
    matcher = toxicity.build_matcher()
    assert toxicity.matches("An 1d10t near the trash can, untrashed", matcher)[0] == ["idiot"]
