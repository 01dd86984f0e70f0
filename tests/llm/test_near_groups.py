"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random

from barvault.llm import near_dedup


def test_groups_equal_brute_force_over_drifting_copies(spark):
    # Invented texts: chains of copies that each change a few words, so the ends of a chain are not alike.
    rng, rows = random.Random(9), []
    for chain in range(4):
        words = [f"c{chain}w{i}" for i in range(80)]
        for _ in range(40):
            rows.append((len(rows), " ".join(words)))
            words = list(words)
            words[rng.randrange(80)] = f"n{len(rows)}"
    sets = [set(zip(t.split(), t.split()[1:])) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    out = near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert {r.doc_id: r.component_id for r in out} == dict(enumerate(group))


def test_members_of_a_loose_group_are_not_met_pair_by_pair(spark):
    # Invented texts: edited copies of one text, some hardly and some heavily, and a second copy of every fifth one.
    rng, base, rows = random.Random(4), [f"w{i}" for i in range(100)], []
    for i in range(200):
        words = list(base)
        for at in rng.sample(range(100), rng.randrange(1, 25)):
            words[at] = f"n{i}x{at}"
        rows.append(words)
        if i % 5 == 0:
            rows.append([*words[:50], f"m{i}", *words[51:]])
    sets = [set(near_dedup.shingle_set(" ".join(w), 2).tolist()) for w in rows]
    links = {(i, j) for j in range(len(rows)) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    pairs = spark.createDataFrame([(-1, i, i, " ".join(base), " ".join(w)) for i, w in enumerate(rows)],
                                  "ref long, id long, component long, text_ref string, text_id string")
    apart = pairs.mapInPandas(near_dedup._differences(2), near_dedup.DIFFERENCES).cache()
    near = {r.id for r in apart.where("linked").collect()}
    met = {(r.a, r.b) for r in near_dedup.sharing_differences(apart).collect()}
    beyond = {(i, j) for i, j in links if i not in near or j not in near}
    assert beyond and beyond <= met and len(met) < 0.1 * len(rows) * (len(rows) - 1) / 2
    assert near == {i for i, s in enumerate(sets) if 100 * len(s & (b := set(near_dedup.shingle_set(" ".join(base), 2).tolist()))) >= 80 * len(s | b)}
