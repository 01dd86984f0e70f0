"""Toxicity from a weighted lexicon, matched with Aho-Corasick on folded text."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.llm.quality import held_out, labelled_sample

# Insults by strength.
LEXICON = {
    "stupid": 2.0, "clown": 2.0, "trash": 2.0, "loser": 2.5, "pathetic": 2.5, "disgusting": 2.5, "worthless": 2.5,
    "dumb": 2.0, "idiot": 3.0, "moron": 3.0, "scum": 3.0, "imbecile": 3.0, "vermin": 3.0, "retard": 4.0,
    "bastard": 3.0, "asshole": 4.0, "bitch": 4.0, "shit": 3.0, "fuck": 4.0, "fucking": 4.0, "kill yourself": 5.0,
    "abruti": 3.0, "cretin": 3.0, "connard": 4.0, "connasse": 4.0, "salope": 4.0, "encule": 4.0, "fils de pute": 5.0, "ferme ta gueule": 4.0,
    "dummkopf": 2.5, "vollidiot": 3.0, "abschaum": 3.0, "arschloch": 4.0, "wichser": 4.0, "hurensohn": 5.0, "missgeburt": 5.0, "halt die fresse": 4.0,
    "estupido": 2.0, "imbecil": 3.0, "gilipollas": 3.0, "pendejo": 3.0, "cabron": 3.0, "hijo de puta": 5.0, "vete a la mierda": 4.0,
}
# Harmless phrases that hold a lexicon word.
EXCEPTIONS = ["trash can", "trash bin", "trash bag", "clown fish", "circus clown", "class clown"]

# Look-alike Cyrillic and Greek letters.
HOMOGLYPHS = str.maketrans("авеіјкмнорсѕтухοαεικν", "abeijkmhopcstyxoaeikv")
_SIGNS = str.maketrans("013457@$", "oieastas")
_WORD = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = range(4, 9)
LEAST_DOCS = 5
_INSIDE = re.compile(r"[013457@$]+(?=[a-z])|(?<=[a-z])[013457]+(?![^\W_])")


def fold(text: str | None) -> str:
    """Lower case, without accents or look-alikes, and with digits inside words read as letters."""
    text = (text or "").lower()
    if not text.isascii():
        text = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)).translate(HOMOGLYPHS)
    return _INSIDE.sub(lambda m: m[0].translate(_SIGNS), text)


def build_matcher() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in [*LEXICON, *EXCEPTIONS]:
        found.add_word(term, term)
    found.make_automaton()
    return found


def matches(text: str | None, matcher: ahocorasick.Automaton) -> tuple[list[str], int]:
    """Lexicon words standing alone outside exception phrases, and the length in words."""
    folded = fold(text)
    spans = []
    for end, term in matcher.iter(folded):
        start = end - len(term) + 1
        if not (start and folded[start - 1].isalnum()) and not folded[end + 1:end + 2].isalnum():
            spans.append((start, end, term))
    excused = [(s, e) for s, e, t in spans if t not in LEXICON]
    inside = {at for s, e in excused for at in range(s, e + 1)}
    return [t for s, _, t in spans if t in LEXICON and s not in inside], folded.count(" ") + 1


def _sample_hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    matcher = build_matcher()
    for batch in batches:
        rows = [(t, label) for text, label in zip(batch["text"], batch["label"]) for t in set(matches(text, matcher)[0])]
        yield pd.DataFrame(rows, columns=["term", "label"]).astype({"term": "object", "label": "int32"})


def _line(text: str | None) -> str:
    """The folded words of a text with single spaces between and around them."""
    return f" {' '.join(_WORD.findall(fold(text)))} "


def _word_terms(word: str) -> list[str]:
    """The word itself and its stems, which are open at the end."""
    return [f" {word} ", *(f" {word[:k]}" for k in STEM_LENGTHS if k <= len(word))]


def _term_counts(wanted: frozenset[str] | None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Stems, words and word pairs with the number of different words or pairs and of texts holding each."""
    wanted_pairs = None if wanted is None else {tuple(t.split()) for t in wanted if t.count(" ") == 3}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses, docs, known = Counter(), Counter(), {}
        for batch in batches:
            for text in batch["text"]:
                words = _line(text).split()
                pairs, different = set(zip(words, words[1:])), set(words)
                if wanted_pairs is not None:
                    pairs &= wanted_pairs
                found = Counter(f" {a} {b} " for a, b in pairs if a != b)
                for word in different:
                    terms = known.get(word)
                    if terms is None:
                        if len(known) > 500_000:
                            known.clear()
                        terms = known[word] = [t for t in _word_terms(word) if wanted is None or t in wanted]
                    for term in terms:
                        found[term] += 1
                found[""] = len(different)
                uses.update(found)
                docs.update(found.keys())
                if len(uses) > 500_000:
                    yield pd.DataFrame({"term": list(uses), "uses": list(uses.values()), "docs": [docs[t] for t in uses]})
                    uses, docs = Counter(), Counter()
        yield pd.DataFrame({"term": pd.Series(list(uses), dtype="object"), "uses": pd.Series(list(uses.values()), dtype="int64"),
                            "docs": pd.Series([docs[t] for t in uses], dtype="int64")})
    return run


def learn_terms(sample: DataFrame) -> dict[str, float]:
    """Stems, words and phrases of any language that mark toxic texts, with the log ratio of their rates.

    A term counts when it stands in several toxic texts and its ratio stays
    above e after two standard errors. Of terms that extend each other the
    one that explains most texts stays; terms around a lexicon word are left out.
    """
    def counts(label: int, wanted: frozenset[str] | None) -> DataFrame:
        parts = sample.where(F.col("label") == label).select("text").mapInPandas(_term_counts(wanted), "term string, uses long, docs long")
        return parts.groupBy("term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))

    toxic = {r.term: (r.uses, r.docs) for r in counts(1, None).where((F.col("docs") >= LEAST_DOCS) | (F.col("term") == "")).collect()}
    clean = {r.term: r.uses for r in counts(0, frozenset(toxic)).collect()} if len(toxic) > 1 else {}
    if not clean.get(""):
        return {}
    shift = math.log(clean[""] / toxic[""][0])
    matcher, ranked = build_matcher(), []
    for term, (uses, docs) in toxic.items():
        a, b = uses + 0.5, clean.get(term, 0) + 0.5
        ratio = math.log(a / b) + shift
        sure = ratio - 2 * math.sqrt(1 / a + 1 / b)
        if term and sure > 1 and not matches(term, matcher)[0] and not any(f" {known} ".startswith(term) for known in LEXICON):
            ranked.append((-sure * docs, term, ratio))
    chosen: dict[str, float] = {}
    for _, term, ratio in sorted(ranked):
        if not any(term.startswith(t) or t.startswith(term) or t in term for t in chosen):
            chosen[term] = ratio
    return chosen


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, threshold: float = 0.5) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted for every document.

    Each lexicon weight is scaled by how often its documents are labelled toxic
    in a bounded training sample. The weights found are summed and divided by a
    slowly growing function of length. Terms learned from the same sample also
    occur in harmless text, so their weights count by their share of the words.
    NULL and empty texts score 0.
    """
    sample = labelled_sample(docs, labels, "toxic", sample_rows).repartition(8).persist()
    hits = sample.mapInPandas(_sample_hits, "term string, label int")
    seen = {r.term: (r.toxic, r.n) for r in hits.groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).collect()}
    weights = {t: w * (seen.get(t, (0, 0))[0] + 4) / (seen.get(t, (0, 0))[1] + 4) for t, w in LEXICON.items()}
    learned = learn_terms(sample)
    sample.unpersist()

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher, marks = build_matcher(), ahocorasick.Automaton()
        for term, weight in learned.items():
            marks.add_word(term, weight)
        marks.make_automaton()
        for texts in batches:
            out = []
            for text in texts:
                terms, words = matches(text, matcher)
                force = sum(weights[t] for t in terms) / (1 + math.log1p(words / 500))
                if learned:
                    line = _line(text)
                    force += 15 * sum(w for _, w in marks.iter(line)) / (line.count(" ") + 100)
                out.append(force / (force + 0.3))
            yield pd.Series(out, dtype="float64")

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
