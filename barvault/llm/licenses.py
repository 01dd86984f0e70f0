"""Licence statements found by ordered signature rules, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.llm.text import alnum_words

# Phrases counted at every place, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licence, keyword that must occur, pattern of its name on lower-cased words, versions.
FAMILIES = [
    ("apache", "apache", "apache(?: software)?(?: license| licence)?", ["1 0", "1 1", "2 0"]),
    ("mit", "mit", "mit(?= license| licence)", []),
    ("bsd", "bsd", "(?:[234] clause )?bsd(?: [234] clause)?(?= license| licence)", []),
    ("agpl", "affero", "(?:gnu )?affero general public license", ["1", "3"]),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license", ["2 1", "3"]),
    ("gpl", "general public", "(?:gnu )?general public license", ["1", "2", "3"]),
    ("mpl", "mozilla", "mozilla public license", ["1 0", "1 1", "2 0"]),
    ("epl", "eclipse", "eclipse public license", ["1 0", "2 0"]),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd", ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa", ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nc", "cc by nc", "cc by nc", ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nd", "cc by nd", "cc by nd", ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-sa", "cc by sa", "cc by sa", ["2 0", "2 5", "3 0", "4 0"]),
    ("cc0", "cc0", "cc0", ["1 0"]),
    ("unlicense", "unlicense", "(?:the )?unlicense", []),
    ("isc", "isc", "isc(?= license| licence)", []),
    ("zlib", "zlib", "zlib(?= license| licence)", []),
    ("boost", "boost", "boost software license", ["1 0"]),
    ("artistic", "artistic", "artistic license", ["1 0", "2 0"]),
    ("odbl", "open database", "open database license", ["1 0"]),
    ("ofl", "open font", "(?:sil )?open font license", ["1 1"]),
    ("public-domain", "public domain", "(?:in|to) the public domain", []),
    ("copyright", "copyright", "copyright(?: c)? (?:19|20)[0-9]{2}", []),
]


def signature_rules() -> list[tuple[str, str, str]]:
    """(label, keyword, pattern) in order of priority: named versions before bare names."""
    versioned = [(f"{label}-{v.replace(' ', '.')}", key, f" {name}(?: version| v)? v?{v}(?: 0)?(?= )")
                 for label, key, name, versions in FAMILIES for v in versions]
    return versioned + [(label, key, f" {name}(?= )") for label, key, name, _ in FAMILIES]


def _places(text: Column, pattern: str, label: str, priority: int) -> Column:
    """Every match as start, negative end, priority and label."""
    kind = "array<struct<start:int,back:int,priority:int,label:string>>"
    lengths = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                           F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found"))

    def step(acc: Column, p: Column) -> Column:
        at = acc["at"] + p["gap"]
        one = F.array(F.struct(at.alias("start"), (-(at + p["hit"])).alias("back"), F.lit(priority).alias("priority"), F.lit(label).alias("label")))
        return F.struct((at + F.coalesce(p["hit"], F.lit(0))).alias("at"),
                        F.when(p["hit"].isNull(), acc["found"]).otherwise(F.concat(acc["found"], one.cast(kind))).alias("found"))

    return F.aggregate(lengths, start, step, lambda s: s["found"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: word count, places of the base phrases, their labels, all labels and a score.

    A rule runs only on texts with its keyword. Of overlapping detections one
    that lies inside another is dropped, the earlier rule winning a tie. The
    score is 0 without labels, 0.5 for a bare name or phrase and 1 when a
    version is named. NULL and empty texts have no words and no labels.
    """
    words = docs.select("doc_id", alnum_words(F.col("text")).alias("words"))
    w = F.col("words")

    def base(word: Column, i: Column) -> Column:
        out = F.lit(None).cast("string")
        for phrase, label in PHRASES.items():
            first, *rest = phrase.split(" ")
            here = word == first
            for k, other in enumerate(rest, 1):
                here = here & F.coalesce(F.get(w, i + k) == other, F.lit(False))
            out = F.when(here, F.lit(label)).otherwise(out)
        return F.struct(i.cast("long").alias("at"), out.alias("label"))

    places = words.select("doc_id", F.size(w).cast("long").alias("n_words"),
                          F.filter(F.transform(w, base), lambda p: p["label"].isNotNull()).alias("base"),
                          F.concat(F.lit(" "), F.array_join(w, " "), F.lit(" ")).alias("line"))
    none = F.array().cast("array<struct<start:int,back:int,priority:int,label:string>>")
    found = F.concat(*[F.when(F.col("line").contains(key), _places(F.col("line"), pattern, label, k)).otherwise(none)
                       for k, (label, key, pattern) in enumerate(signature_rules())])
    ruled = places.select("doc_id", "n_words", "base", F.array_sort(found).alias("found"))
    start = F.struct(F.lit(0).alias("upto"), F.array().cast("array<string>").alias("labels"))
    outer = F.aggregate("found", start, lambda acc, m: F.struct(
        F.greatest(acc["upto"], -m["back"]).alias("upto"),
        F.when(-m["back"] > acc["upto"], F.array_union(acc["labels"], F.array(m["label"]))).otherwise(acc["labels"]).alias("labels")),
        lambda s: s["labels"])
    base_labels = F.array_sort(F.array_distinct(F.col("base.label")))
    labels = F.array_sort(F.array_union(base_labels, outer))
    named = ruled.select("*", base_labels.alias("b"), labels.alias("l"))
    return named.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(F.col("base.at")).alias("first_word"),
        F.array_max(F.col("base.at")).alias("last_word"), F.array_join("b", ",").alias("base_labels"), F.array_join("l", ",").alias("labels"),
        F.when(F.exists("l", lambda x: x.rlike(r"-[0-9](\.[0-9])?$")), 1.0).when(F.size("l") > 0, 0.5).otherwise(0.0).alias("score"))
