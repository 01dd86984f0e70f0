"""Text quality from random-indexing word vectors and a small neural network.

Word vectors sum the sparse random index vectors of neighbouring words over a
bounded labelled sample. Each word has a vector of its own and one of its shape,
which also serves words never seen before. A document pools both (mean, spread
and how well neighbours fit); a two-layer network scores the pool, and a
temperature fitted on rows set aside calibrates the probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 6000
SHAPES = 1024
WORD_IDS = 8192
KNOWN_WORDS = 200_000
DIMENSIONS = 48
HIDDEN = 24

_PIECE = re.compile(r"\S+")
_RUNS = re.compile(r"(.)\1+")
_OUTER = ".,;:!?\"'()[]"
_INDEX = np.random.Generator(np.random.PCG64(3)).choice([-1.0, 0.0, 1.0], (SHAPES + WORD_IDS, DIMENSIONS), p=[0.05, 0.9, 0.05]).astype(np.float32)


def _word_form(word: str) -> str:
    """A word's shape with runs joined (Aa., A!, a#), so unseen words still have a vector."""
    shape = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    return _RUNS.sub(r"\1", shape)


def word_ids(text: str | None, known: dict[str, int]) -> np.ndarray:
    """Rows of the vector table for each word: its shape's and its own, regardless of case and outer punctuation."""
    out = []
    for word in _PIECE.findall(text or ""):
        at = known.get(word)
        if at is None:
            if len(known) >= KNOWN_WORDS:
                known.clear()
            shape = zlib.crc32(_word_form(word).encode("utf-8", "replace")) % SHAPES
            own = zlib.crc32(word.lower().strip(_OUTER).encode("utf-8", "replace")) % WORD_IDS
            at = known[word] = shape * WORD_IDS + own
        out.append(at)
    shapes, own = np.divmod(np.array(out, np.int64), WORD_IDS)
    return np.stack([shapes, SHAPES + own], axis=1)


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total, known = np.zeros((SHAPES + WORD_IDS, DIMENSIONS), np.float32), {}
    for batch in batches:
        for text in batch["text"]:
            ids = word_ids(text, known)
            for column in ids.T:
                np.add.at(total, column[1:], _INDEX[column[:-1]])
                np.add.at(total, column[:-1], _INDEX[column[1:]])
    yield pd.DataFrame({"part": [total.tobytes()]})


def _neighbour_fit(ids: np.ndarray, vectors: np.ndarray) -> float:
    """Mean product of neighbouring words' vectors; blocks keep a long text within bounded memory."""
    total = 0.0
    for at in range(0, len(ids) - 1, 4096):
        block = vectors[ids[at:at + 4097]]
        total += float(np.einsum("ij,ij->", block[1:], block[:-1]))
    return total / max(1, len(ids) - 1)


def pool(text: str | None, vectors: np.ndarray, known: dict[str, int]) -> np.ndarray:
    """Mean, spread and fit of neighbours over a document's word vectors, with repeats of the last words."""
    ids = word_ids(text, known)
    if not len(ids):
        return np.zeros(4 * DIMENSIONS + 5, np.float32)
    parts = []
    for column in ids.T:
        used, counts = np.unique(column, return_counts=True)
        v, w = vectors[used], (counts / len(ids)).astype(np.float32)
        mean = w @ v
        parts += [mean, np.sqrt(np.maximum(w @ (v * v) - mean * mean, 0))]
    own = ids[:, 1]
    fit = _neighbour_fit(own, vectors)
    same = np.count_nonzero(own[1:] == own[:-1]) / len(own)
    return np.concatenate([*parts, [fit, same, len(used) / len(ids), np.log1p(len(ids)) / 10, 1]]).astype(np.float32)


def looped(text: str, words: int = 12) -> str:
    """The first words of a text over and over, at its length: what keyword spam looks like."""
    pieces = _PIECE.findall(text)
    return " ".join((pieces[:words] * (len(pieces) // words + 1))[:len(pieces)])


def _pools(vectors: bytes):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, known = np.frombuffer(vectors, np.float32).reshape(-1, DIMENSIONS), {}
        for batch in batches:
            spam = [looped(t) for t, label in zip(batch["text"], batch["label"]) if label == 1 and t and len(t) > 500][::8]
            yield pd.DataFrame({"pool": [pool(t, table, known).tobytes() for t in [*batch["text"], *spam]], "label": [*batch["label"], *[0] * len(spam)]})
    return run


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, steps: int = 1500) -> dict[str, np.ndarray]:
    """Two-layer network by full-batch Adam, then a temperature fitted on every fifth row."""
    rng = np.random.Generator(np.random.PCG64(11))
    centre, scale = x.mean(0), x.std(0) + 1e-3
    held = np.arange(len(x)) % 5 == 0 if len(x) >= 50 else np.zeros(len(x), bool)
    z, t = ((x - centre) / scale)[~held], y[~held]
    p = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    m, s = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p]
    for step in range(1, steps + 1):
        h = np.tanh(z @ p[0] + p[1])
        d = (_sigmoid(h @ p[2] + p[3]) - t) / len(t)
        back = np.outer(d, p[2]) * (1 - h * h)
        for i, g in enumerate([z.T @ back + 1e-3 * p[0], back.sum(0), h.T @ d + 1e-3 * p[2], d.sum(keepdims=True)]):
            m[i], s[i] = 0.9 * m[i] + 0.1 * g, 0.999 * s[i] + 0.001 * g * g
            p[i] = p[i] - 0.01 * (m[i] / (1 - 0.9**step)) / (np.sqrt(s[i] / (1 - 0.999**step)) + 1e-8)
    model = {"centre": centre, "scale": scale, "w1": p[0], "b1": p[1], "w2": p[2], "b2": p[3], "temperature": np.ones(1)}
    if held.any():
        logits = _logits(model, x[held])
        losses = {k: -np.mean(np.log(np.where(y[held] == 1, _sigmoid(logits / k), 1 - _sigmoid(logits / k)) + 1e-9)) for k in np.geomspace(0.5, 8, 40)}
        model["temperature"] = np.array([min(losses, key=losses.get)])
    return model


def _logits(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    return np.tanh((x - model["centre"]) / model["scale"] @ model["w1"] + model["b1"]) @ model["w2"] + model["b2"]


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, rows: int) -> DataFrame:
    """At most ``rows`` training rows (text, label), chosen by a hash of the id; every fifth id by checksum is left out."""
    known = labels.where(F.col(column).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = known.select("doc_id", F.col(column).cast("int").alias("label")).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def held_out(doc_id):
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, threshold: float = 0.3) -> DataFrame:
    """``docs`` with held_out, score (probability of good quality) and predicted.

    Only the text is scored; NULL and empty texts get the score of an empty
    pool. Without usable labels every score is 0.5. Existing columns of the
    result names are replaced.
    """
    sample = labelled_sample(docs, labels, "quality", sample_rows).repartition(8).persist()
    parts = sample.select("text").mapInPandas(_contexts, "part binary").collect()  # eight fixed-size tables
    vectors = sum((np.frombuffer(r.part, np.float32) for r in parts), np.zeros(_INDEX.size, np.float32)).reshape(-1, DIMENSIONS)
    vectors = (vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-6) + 0.5 * _INDEX).astype(np.float32)
    rows = sample.mapInPandas(_pools(vectors.tobytes()), "pool binary, label int").collect()  # at most an eighth more than sample_rows
    sample.unpersist()
    rows.sort(key=lambda r: (bytes(r.pool), r.label))
    y = np.array([r.label for r in rows], float)
    model = fit_network(np.stack([np.frombuffer(r.pool, np.float32) for r in rows]).astype(float), y) if len(set(y)) == 2 else None

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for texts in batches:
            if model is None or not len(texts):
                yield pd.Series(np.full(len(texts), 0.5))
                continue
            x = np.stack([pool(t, vectors, known) for t in texts]).astype(float)
            yield pd.Series(_sigmoid(_logits(model, x) / model["temperature"]))

    return docs.withColumns({"held_out": held_out(F.col("doc_id")), "score": score("text")}).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents the classifier accepts, columns unchanged."""
    return score_quality(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"), labels).where("predicted = 1").select("row.*")
