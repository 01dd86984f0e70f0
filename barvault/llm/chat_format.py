"""Chat turns as training text: typed content parts, reversible escapes and a loss mask.

One turn becomes one segment of text, and the segments of a conversation in turn
order are its training text, so a conversation of any length is formatted row by
row. A segment reads ``⟦turn ROLE⟧``, a line break, the content, ``⟦/turn⟧`` and
a line break.

A visitor handles each typed part of the content. Text is escaped, so that it can't
hold a control string; an image, a recording or a document becomes a placeholder,
and the visitor records what it stands for and how many tokens it grows to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote_plus

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every control string starts with this bracket, and texts can't hold it without a backslash behind it.
BRACKET = "\u27e6"
CLOSE = "\u27e6/turn\u27e7\n"
PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
_BUILT = "struct<text:string,loss:array<struct<start:int,stop:int>>,attachments:array<struct<kind:string,uri:string,tokens:long>>>"


def escape(text: Column) -> Column:
    """Put a backslash behind every opening bracket; all other text stays as it is.

    One character decides, so a control string can't arise where two parts meet either.
    """
    return F.replace(text, F.lit(BRACKET), F.lit(BRACKET + "\\"))


_PLACEHOLDER = re.compile("\u27e6(?:image|audio|document)\u27e7")


def unescape(text: str) -> str:
    return text.replace(BRACKET + "\\", BRACKET)


@dataclass(frozen=True)
class PartVisitor:
    """What each kind of part adds to a turn. The fields are the rates by which attachments grow into tokens."""
    image_patch: int = 28  # Pixels on a side of the square that one token covers.
    audio_tokens_per_second: float = 25.0
    document_tokens_per_page: int = 1024

    def text(self, part: Column) -> Column:
        return escape(F.coalesce(part["text"], F.lit("")))

    def image_tokens(self, part: Column) -> Column:
        return F.ceil(part["width"] / self.image_patch) * F.ceil(part["height"] / self.image_patch)

    def audio_tokens(self, part: Column) -> Column:
        return F.ceil(part["seconds"] * self.audio_tokens_per_second)

    def document_tokens(self, part: Column) -> Column:
        return part["pages"] * self.document_tokens_per_page

    def visit(self, built: Column, part: Column, in_loss: Column) -> Column:
        """The turn so far with one more part behind it."""
        kind = part["kind"]
        attached = F.coalesce(kind.isin("image", "audio", "document"), F.lit(False))
        tokens = (F.when(kind == "image", self.image_tokens(part)).when(kind == "audio", self.audio_tokens(part))
                  .when(kind == "document", self.document_tokens(part)))
        added = F.when(attached, F.concat(F.lit(BRACKET), kind, F.lit("\u27e7"))).otherwise(self.text(part))
        start = F.char_length(built["text"])
        span = F.array(F.struct(start.alias("start"), (start + F.char_length(added)).alias("stop")))
        attachment = F.array(F.struct(kind.alias("kind"), part["uri"].alias("uri"), F.coalesce(tokens, F.lit(1)).cast("long").alias("tokens")))
        return F.struct(
            F.concat(built["text"], added).alias("text"),
            F.when(in_loss & ~attached, F.concat(built["loss"], span)).otherwise(built["loss"]).alias("loss"),
            F.when(attached, F.concat(built["attachments"], attachment)).otherwise(built["attachments"]).alias("attachments")).cast(_BUILT)


def format_turns(turns: DataFrame, loss_role: str = "assistant", visitor: PartVisitor = PartVisitor()) -> DataFrame:
    """Format every row of ``conv_id, turn, role`` and ``parts`` (or plain ``text``) as one segment.

    Returns conv_id, turn, ``formatted``, ``loss`` (spans of code points whose text
    is trained on: the text parts of ``loss_role``), and ``attachments`` in the order
    of their placeholders, each with the tokens it grows to (1 where its size is
    unknown). NULL text counts as empty, a NULL role is kept apart from an empty one,
    and a part of another kind counts as text. Repeated rows stay repeated; other
    columns are ignored.
    """
    if "parts" in turns.columns:
        parts = F.coalesce(F.col("parts"), F.array()).cast(f"array<{PART}>")
    else:
        missing = [F.lit(None).cast(t).alias(n) for n, t in (("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
        parts = F.array(F.struct(F.lit("text").alias("kind"), F.col("text").alias("text"), *missing))
    opening = F.concat(F.lit(BRACKET + "turn"), F.coalesce(F.concat(F.lit(" "), F.url_encode("role")), F.lit("")), F.lit("\u27e7\n"))
    empty = F.struct(opening.alias("text"), F.array().alias("loss"), F.array().alias("attachments")).cast(_BUILT)
    in_loss = F.coalesce(F.col("role") == loss_role, F.lit(False))
    built = F.aggregate(parts, empty, lambda state, part: visitor.visit(state, part, in_loss))
    return (turns.select("conv_id", "turn", built.alias("built"))
            .select("conv_id", "turn", F.concat("built.text", F.lit(CLOSE)).alias("formatted"), "built.loss", "built.attachments"))


def read_segment(segment: str) -> tuple[str | None, str]:
    """The role and the text of a formatted turn, without its attachments."""
    head, body = segment.split("\u27e7\n", 1)
    role = unquote_plus(head[6:]) if head.startswith(BRACKET + "turn ") else None
    return role, unescape(_PLACEHOLDER.sub("", body[:-len(CLOSE)]))


class _Digest:
    """What one conversation's segments add up to, taken in one after another."""

    def __init__(self, conv_id: str | None):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, segment: str, spans: list) -> None:
        role, text = read_segment(segment)
        self.turns.update(f"{role or ''}\n{text}\n".encode())
        for s in spans:
            trained = unescape(segment[s["start"]:s["stop"]])
            self.loss.update(trained.encode())
            self.loss_chars += len(trained)
        self.n_turns += 1
        self.formatted_chars += len(segment)

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


_DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current = None
    for batch in batches:
        done = []
        for r in batch.itertuples(index=False):
            if current is None or current.conv_id != r.conv_id:
                if current:
                    done.append(current.row())
                current = _Digest(r.conv_id)
            current.add(r.formatted, r.loss)
        yield pd.DataFrame(done, columns=_DIGEST_COLUMNS)
    if current:
        yield pd.DataFrame([current.row()], columns=_DIGEST_COLUMNS)


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, digests of what a trainer reads from the formatted turns.

    Segments stream through in turn order (NULL first, then by text), so a
    conversation of any length needs the memory of one batch. Its digest is one
    SHA-256 over all its text, which has to pass through one task.
    """
    rows = (formatted.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", "formatted", "loss")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").drop("turn"))
    schema = "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return rows.mapInPandas(_digests, schema).withColumn("conv_id", F.col("conv_id").cast(formatted.schema["conv_id"].dataType))
