"""Product codes of vectors: each vector becomes one codebook entry per part.

Codebooks are learned by k-means over whole numbers, so results repeat exactly.
The rounds never visit every vector. Each chunk of vectors builds, once and per
part, a metric tree of balls by the anchors method: middle-sized balls first,
by letting new anchors steal the points nearer to them, then larger balls over
those by merging neighbours. Every ball keeps the sum and count of its points. In a round,
a ball inherits its parent's list of candidate entries and strikes out those that
another entry beats everywhere in the ball. Once one is left, the ball's sum and
count go to it whole; only points of balls that stay undecided are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barvault.llm.text import bounded_broadcast, staged

SCALE = 4096
LIMIT = 2**27  # Whole-number components stay below this, so that squared distances fit into 64 bits.
CHUNK = 4096
FOREST = ("vec_id array<string>, label array<string>, point array<long>, member array<int>, part array<int>, parent array<int>, "
          "depth array<int>, start array<int>, stop array<int>, radius array<double>, centre array<double>, total array<long>")


@dataclass
class Ball:
    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple = ()


def _ball(points: np.ndarray, members: np.ndarray, children: tuple = ()) -> Ball:
    own = points[members]
    centre = own.mean(axis=0)
    return Ball(members, centre, float(np.sqrt(((own - centre) ** 2).sum(axis=1).max())), children)


def anchor_balls(points: np.ndarray) -> list[Ball]:
    """The middle layer: about the square root of as many balls as points.

    Each new anchor is the farthest point of the widest ball. It looks only at points
    farther from their anchor than half the way between both anchors, since no other
    can be nearer to it.
    """
    owner, anchors = np.zeros(len(points), int), [points[0]]
    far = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    while len(anchors) < np.sqrt(len(points)) and far.max() > 0:
        new = points[far.argmax()]
        between = np.sqrt(((np.array(anchors) - new) ** 2).sum(axis=1))
        near = np.flatnonzero(far >= between[owner] / 2)
        dist = np.sqrt(((points[near] - new) ** 2).sum(axis=1))
        won = near[dist < far[near]]
        owner[won], far[won] = len(anchors), dist[dist < far[near]]
        anchors.append(new)
    order = np.argsort(owner, kind="stable")
    return [_ball(points, m) for m in np.split(order, np.cumsum(np.bincount(owner))[:-1]) if len(m)]


def merge_balls(points: np.ndarray, balls: list[Ball]) -> Ball:
    """Join the smallest ball with the one it reaches soonest, until one ball holds all."""
    balls = list(balls)
    while len(balls) > 1:
        centres, radii = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
        small = int(radii.argmin())
        reach = np.sqrt(((centres - centres[small]) ** 2).sum(axis=1)) + radii
        reach[small] = np.inf
        a, b = balls[small], balls[int(reach.argmin())]
        balls = [x for x in balls if x is not a and x is not b] + [_ball(points, np.concatenate([a.members, b.members]), (a, b))]
    return balls[0]


def _flat_tree(points: np.ndarray, part: int) -> tuple[np.ndarray, list[tuple]]:
    """The members in tree order, and each ball with its slice of them, parents first."""
    root = merge_balls(points.astype(float), anchor_balls(points.astype(float)))
    out, queue = [], [(root, -1, 0, 0)]
    for ball, parent, depth, start in queue:
        if ball.children:
            first, second = ball.children
            queue += [(first, len(out), depth + 1, start), (second, len(out), depth + 1, start + len(first.members))]
        out.append((part, parent, depth, start, start + len(ball.members), ball.radius, ball.centre, points[ball.members].sum(axis=0)))
    return root.members, out


def _plant(batches: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """One row per chunk of vectors: the points, and the balls of all parts behind one another."""
    for batch in batches:
        for at in range(0, len(batch), CHUNK):
            chunk = batch.iloc[at:at + CHUNK]
            points = np.stack(chunk["point"].to_numpy()).reshape(len(chunk), parts, -1)
            members, balls = [], []
            for part in range(parts):
                order, tree = _flat_tree(points[:, part], part)
                members.append(order)
                balls += [(p, up + len(balls) if up >= 0 else -1, *rest) for p, up, *rest in tree]
            part, parent, depth, start, stop, radius, centre, total = zip(*balls)
            yield pd.DataFrame([[chunk["vec_id"].tolist(), chunk["label"].tolist(), points.ravel(), np.concatenate(members), part, parent,
                                 depth, start, stop, radius, np.concatenate(centre), np.concatenate(total)]],
                               columns=[c.split(" ")[0] for c in FOREST.split(", ")])


def _still_possible(mask: np.ndarray, centre: np.ndarray, radius: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Strike out entries that the entry nearest to a ball's centre beats at every point of the ball."""
    entries = entries.astype(float)
    score = (entries ** 2).sum(axis=1) - 2 * centre @ entries.T  # Squared distance, less what all entries share.
    best = np.where(mask, score, np.inf).argmin(axis=1)
    apart = np.sqrt(((entries[:, None] - entries[None]) ** 2).sum(axis=2))[best]
    lead = score - score[np.arange(len(best)), best][:, None] - 2 * radius[:, None] * apart
    slack = 1e-9 * (1 + np.abs(score).max() + (centre ** 2).sum(axis=1).max() + (radius ** 2).max())
    mask = mask & (lead <= slack)
    mask[np.arange(len(best)), best] = True
    return mask


def _settle(row, part: int, entries: np.ndarray) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Pass the candidate lists down one part's tree.

    Returns the balls owned by one entry, as (ball, entry), then the undecided
    points (places in the part's member order) and the entries still possible for each.
    """
    balls = np.flatnonzero(row.part == part)
    first, width = balls[0], entries.shape[1]
    parent, depth = row.parent[balls] - first, row.depth[balls]
    centre, radius = row.centre.reshape(-1, width)[balls], row.radius[balls]
    has_children = np.zeros(len(balls), bool)
    has_children[parent[1:]] = True
    masks = np.ones((len(balls), len(entries)), bool)
    is_open, owned, waiting = np.zeros(len(balls), bool), [], []
    for level in range(depth.max() + 1):
        here = np.flatnonzero(depth == level)
        if level:
            here = here[is_open[parent[here]]]
            masks[here] = masks[parent[here]]
        if not len(here):
            break
        masks[here] = _still_possible(masks[here], centre[here], radius[here], entries)
        single = masks[here].sum(axis=1) == 1
        owned += [(first + b, int(masks[b].argmax())) for b in here[single]]
        is_open[here[~single]] = True
        waiting += [b for b in here[~single] if not has_children[b]]
    places = np.concatenate([np.arange(row.start[first + b], row.stop[first + b]) for b in waiting]) if waiting else np.zeros(0, int)
    allowed = np.concatenate([np.repeat(masks[b][None], row.stop[first + b] - row.start[first + b], axis=0) for b in waiting]) \
        if waiting else np.zeros((0, len(entries)), bool)
    return owned, places, allowed


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((points[:, None] - entries[None]) ** 2).sum(axis=2)


def _unpacked(row, parts: int) -> tuple[np.ndarray, np.ndarray]:
    return row.point.reshape(len(row.vec_id), parts, -1), row.member.reshape(parts, -1)


def _nearest(points: np.ndarray, entries: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Index of the nearest allowed entry of each point, the lower one on a tie."""
    return np.where(allowed, _distances(points, entries), np.iinfo(np.int64).max).argmin(axis=1)


def _sums(batches: Iterator[pd.DataFrame], books: np.ndarray) -> Iterator[pd.DataFrame]:
    """Sum and count of the vectors nearest to each entry, over all chunks of a task."""
    parts, k, width = books.shape
    total, count = np.zeros(books.shape, np.int64), np.zeros((parts, k), np.int64)
    for batch in batches:
        for row in batch.itertuples(index=False):
            points, members = _unpacked(row, parts)
            ball_total = row.total.reshape(-1, width)
            for part, entries in enumerate(books):
                owned, places, allowed = _settle(row, part, entries)
                for ball, entry in owned:
                    total[part, entry] += ball_total[ball]
                    count[part, entry] += row.stop[ball] - row.start[ball]
                own = points[members[part][places], part]
                nearest = _nearest(own, entries, allowed)
                np.add.at(total[part], nearest, own)
                count[part] += np.bincount(nearest, minlength=k)
    yield pd.DataFrame([(p, e, total[p, e], count[p, e]) for p in range(parts) for e in range(k) if count[p, e]],
                       columns=["part", "entry", "total", "n"])


def _codes(batches: Iterator[pd.DataFrame], books: np.ndarray) -> Iterator[pd.DataFrame]:
    parts = len(books)
    for batch in batches:
        for row in batch.itertuples(index=False):
            points, members = _unpacked(row, parts)
            code, error = np.zeros(points.shape[:2], int), np.zeros(len(points), np.int64)
            for part, entries in enumerate(books):
                owned, places, allowed = _settle(row, part, entries)
                for ball, entry in owned:
                    code[members[part][row.start[ball]:row.stop[ball]], part] = entry
                undecided = members[part][places]
                code[undecided, part] = _nearest(points[undecided, part], entries, allowed)
                error += ((points[:, part] - entries[code[:, part]]) ** 2).sum(axis=1)
            yield pd.DataFrame({"vec_id": row.vec_id, "label": row.label, "code": ["".join(f"{e:02x}" for e in c) for c in code], "error": error})


def _whole_numbers(vectors: DataFrame, parts: int) -> DataFrame:
    """Vectors without missing or endless components, as whole numbers of one common width."""
    x = F.col("embedding")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    kept = vectors.where(x.isNotNull() & ~F.coalesce(bad, F.lit(False)))
    widest = kept.agg(F.max(F.size(x))).first()[0] or 1
    width = -(-widest // parts) * parts
    floor = F.transform(x, lambda v: F.greatest(F.least(F.floor(v.cast("double") * SCALE), F.lit(LIMIT)), F.lit(-LIMIT)))
    padded = F.concat(floor, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(x)))
    return kept.select("vec_id", "label", padded.alias("point"))


def encode(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks over all vectors and encode every one of them.

    ``vectors`` has vec_id, embedding and label. Returns one row per kept vector
    (vec_id, label, ``code`` with two hex digits per part, ``error``: its squared
    distance from what the code stands for) and the codebooks as an array of part,
    entry and component. Components are floors of 4096 times the value.

    Vectors that are NULL or hold a NULL, NaN or infinite component are left out.
    Repeated vectors are coded alike, each with its own row. Vectors shorter than the
    longest, or of a width that the parts don't divide, count as filled up with
    zeros; components beyond 32,768 count as that. With fewer vectors than entries the
    codebooks are smaller, and an empty table gives no rows. Other columns are ignored.
    """
    points = _whole_numbers(vectors, parts)
    start = points.orderBy(F.col("vec_id").asc_nulls_last(), "point").limit(entries).select("point").collect()
    texts = points.select(F.col("vec_id").cast("string"), F.col("label").cast("string"), "point")
    if not start:
        books = np.zeros((parts, 0, 1), np.int64)
        codes = texts.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    else:
        books = np.array([r["point"] for r in start], np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)
        forest = staged(texts.mapInPandas(lambda batches: _plant(batches, parts), FOREST), "balls")
        for _ in range(rounds):
            books = _next_books(forest, books)
        codes = forest.mapInPandas(lambda batches: _codes(batches, books), "vec_id string, label string, code string, error long")
    types = {c: vectors.schema[c].dataType for c in ("vec_id", "label")}
    return codes.withColumns({c: F.col(c).cast(t) for c, t in types.items()}), books


def _next_books(forest: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry moves to the floored mean of its vectors; an unused one stays."""
    sums = forest.mapInPandas(lambda batches: _sums(batches, books), "part int, entry int, total array<long>, n long")
    moved = books.copy()
    for r in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(books.shape[2])]).alias("total")).collect():
        moved[r["part"], r["entry"]] = np.array(r["total"], np.int64) // r["n"]
    return moved


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 over all components in order of part, entry and place, written in decimal and joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``: the summed error of all vectors of the same label, unlabelled ones together."""
    codes = staged(codes, "codes")
    sums = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(bounded_broadcast(sums), F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
