"""Table contracts: whole-table audits of row rules, keys, references, UIDs and JSON.

A constrained store rejects one bad row at a time; here each rule is a
column expression evaluated over the whole table, and each audit returns a
violation DataFrame (empty means the table conforms). A rule on a NULL value
passes unless the value is required.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.functions.dates import parse_date
from barvault.functions.json_text import json_kind_col
from barvault.session import checkpoint_root
from barvault.sources.tables import PUBLIC_COLUMNS

UID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


@dataclass
class RowRule:
    """A named check; ``fails`` is a boolean Column that is true when the row breaks it."""
    name: str
    fails: Column


@dataclass
class TableContract:
    table: str
    row_id: str
    rules: list[RowRule] = field(default_factory=list)


def _enum_fails(col: str, values: list[str], required: bool = False) -> Column:
    c = F.col(col)
    bad = ~c.isin(values)
    return (c.isNull() | bad) if required else F.coalesce(bad, F.lit(False))


def _range_fails(col: str, lo: int, hi: int, required: bool = False) -> Column:
    c = F.col(col)
    bad = (c < lo) | (c > hi)
    return (c.isNull() | bad) if required else F.coalesce(bad, F.lit(False))


def model_output_contract() -> TableContract:
    thesis = F.col("kind") == "THESIS"
    generic = F.col("kind") == "GENERIC"
    return TableContract("model_outputs", "output_id", [
        RowRule("kind_enum", _enum_fails("kind", ["GENERIC", "THESIS"])),
        RowRule("analysis_uid_length", F.coalesce(F.length("analysis_uid") != 36, F.lit(False))),
        RowRule("importance_score_range", _range_fails("importance_score", 1, 5)),
        RowRule("thesis_id_required", F.coalesce(thesis & F.col("thesis_id").isNull(), F.lit(False))),
        RowRule("impact_direction_enum", F.coalesce(
            thesis & _enum_fails("impact_direction", ["POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED"], True),
            F.lit(False))),
        RowRule("impact_severity_range", F.coalesce(thesis & _range_fails("impact_severity", 1, 5, True),
                                                    F.lit(False))),
        RowRule("thesis_id_null", F.coalesce(generic & F.col("thesis_id").isNotNull(), F.lit(False))),
    ])


def thesis_contract() -> TableContract:
    return TableContract("theses", "thesis_id", [
        RowRule("status_enum", _enum_fails("status", ["DRAFT", "ACTIVE", "INVALIDATED", "ARCHIVED"])),
        RowRule("title_not_empty", F.coalesce(F.trim(F.col("title")) == "", F.lit(True))),
    ])


def rule_failures(df: DataFrame, contract: TableContract) -> Column:
    """Array of the names of the rules a row breaks, in rule order."""
    return F.array_compact(F.array(*[F.when(r.fails, F.lit(r.name)) for r in contract.rules]))


def audit_rows(df: DataFrame, contract: TableContract) -> DataFrame:
    """One row per violated (table, row id, rule)."""
    return df.select(F.lit(contract.table).alias("table_name"), F.col(contract.row_id).cast("long").alias("row_id"),
                     F.explode(rule_failures(df, contract)).alias("rule"))


def audit_json(df: DataFrame, table: str, row_id: str, columns: dict[str, bool]) -> DataFrame:
    """Stored JSON text that does not parse; ``columns`` maps a column to 'must be an array'."""
    long = df.select(F.col(row_id).cast("long").alias("row_id"),
                     F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                                                 F.lit(arr).alias("must_array"))
                                        for c, arr in columns.items()])))
    kind = json_kind_col(F.col("value"))
    return (long.filter(F.col("value").isNotNull()).withColumn("kind", kind)
            .filter((F.col("kind") == "invalid") | (F.col("must_array") & (F.col("kind") != "array")))
            .select(F.lit(table).alias("table_name"), "row_id", "column_name", "value"))


@dataclass
class UniqueKey:
    check_name: str
    df: DataFrame
    columns: list[Column]


def audit_unique(keys: list[UniqueKey]) -> DataFrame:
    """Key values held by more than one row; a key containing NULL never collides."""
    frames = []
    for k in keys:
        cols = [c.alias(f"k{i}") for i, c in enumerate(k.columns)]
        names = [f"k{i}" for i in range(len(cols))]
        keyed = k.df.select(*cols).dropna(subset=names)
        frames.append(keyed.groupBy(*names).agg(F.count(F.lit(1)).cast("long").alias("n"))
                      .filter(F.col("n") > 1)
                      .select(F.lit(k.check_name).alias("check_name"),
                              F.array(*[F.col(n).cast("string") for n in names]).alias("key_values"), "n"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bar_key_columns() -> list[Column]:
    return [F.col("ts_code"), F.date_format(parse_date(F.col("trade_date")), "yyyy-MM-dd")]


@dataclass
class Reference:
    name: str
    child: DataFrame
    child_col: str
    parent: DataFrame
    parent_col: str


def audit_foreign_keys(refs: list[Reference]) -> DataFrame:
    """Missing parents per reference, with the number of child rows holding each value.

    Children are counted per value first (partial aggregation), so a value
    repeated on millions of rows reaches the anti-join as one row.
    """
    frames = []
    for r in refs:
        counted = (r.child.filter(F.col(r.child_col).isNotNull())
                   .groupBy(F.col(r.child_col).alias("missing_value")).agg(F.count(F.lit(1)).alias("n")))
        parents = r.parent.select(F.col(r.parent_col).alias("missing_value")).distinct()
        frames.append(counted.join(parents, "missing_value", "left_anti")
                      .select(F.lit(r.name).alias("reference"), F.col("missing_value").cast("long"),
                              F.col("n").cast("long")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def uid_ok(c: Column) -> Column:
    return c.rlike(UID_PATTERN)


def audit_uid_format(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Distinct non-NULL values that are not lower-case 8-4-4-4-12 hex, with row counts."""
    frames = []
    for name, df, col in columns:
        frames.append(df.filter(F.col(col).isNotNull() & ~uid_ok(F.col(col)))
                      .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).cast("long").alias("n"))
                      .select(F.lit(name).alias("column_name"), "value", "n"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Value patterns that look like credentials.
CREDENTIAL_VALUE_PATTERNS = {
    "private_key_block": r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
    "aws_access_key": r"\bAKIA[0-9A-Z]{16}\b",
    "secret_key_token": r"\bsk-[A-Za-z0-9_\-]{16,}",
    "github_token": r"\bgh[pousr]_[A-Za-z0-9]{20,}",
    "bearer_token": r"(?i)\bbearer\s+[A-Za-z0-9._\-]{16,}",
    "credential_assignment": r"(?i)\b(password|passwd|pwd|token|secret|api[_-]?key)\s*[=:]\s*\S{4,}",
}


def audit_privacy(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns not declared public and credential-like values in tables meant for export.

    One row per (table, column, finding) with the number of rows concerned;
    column findings count every row of the table.
    """
    frames = []
    for name, df in tables.items():
        for c in df.columns:
            if c not in PUBLIC_COLUMNS.get(name, ()):
                frames.append(df.agg(F.count(F.lit(1)).cast("long").alias("n")).select(
                    F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit("not_public").alias("finding"), "n"))
        text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        if not text_cols:
            continue
        long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                           for c in text_cols]))).filter(F.col("value").isNotNull())
        hits = F.array_compact(F.array(*[F.when(F.col("value").rlike(p), F.lit(f"credential_value:{k}"))
                                         for k, p in CREDENTIAL_VALUE_PATTERNS.items()]))
        frames.append(long.select("column_name", F.explode(hits).alias("finding"))
                      .groupBy("column_name", "finding").agg(F.count(F.lit(1)).cast("long").alias("n"))
                      .select(F.lit(name).alias("table_name"), "column_name", "finding", "n"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def admission_precheck(outputs: DataFrame, reports: DataFrame, theses: DataFrame) -> DataFrame:
    """Outputs with the first stateless reason to reject them (row rules, UID format, references)."""
    contract = model_output_contract()
    fails = rule_failures(outputs, contract)
    known_reports = reports.select(F.col("report_id").alias("r_id")).distinct().withColumn("r_ok", F.lit(True))
    known_theses = theses.select(F.col("thesis_id").alias("t_id")).distinct().withColumn("t_ok", F.lit(True))
    joined = (outputs.join(known_reports, F.col("report_id") == F.col("r_id"), "left")
              .join(known_theses, F.col("thesis_id") == F.col("t_id"), "left"))
    reason = (F.when(F.size(fails) > 0, fails[0])
              .when(F.col("analysis_uid").isNotNull() & ~uid_ok(F.col("analysis_uid")), F.lit("uid_format"))
              .when(F.col("report_id").isNotNull() & F.col("r_ok").isNull(), F.lit("missing_report"))
              .when(F.col("thesis_id").isNotNull() & F.col("t_ok").isNull(), F.lit("missing_thesis")))
    version_cols = ["report_id", "thesis_id", "model_provider", "model_id", "prompt_version", "analysis_version"]
    all_set = F.lit(True)
    for c in version_cols:
        all_set = all_set & F.col(c).isNotNull()
    return joined.select("output_id", "analysis_uid",
                         F.when(all_set, F.struct(*version_cols)).alias("vkey"), reason.alias("reason"))


def admit_outputs(outputs: DataFrame, reports: DataFrame, theses: DataFrame) -> DataFrame:
    """Admit outputs in output_id order into an empty store; each rejected row gets its first reason.

    Stateless rules are checked once for all rows. Rows whose UID and version
    key are unique among the remaining rows are accepted directly. Rows that
    share a UID or version key are resolved in rounds: a row is accepted when
    it is the smallest undecided id in both of its groups, and undecided rows
    sharing a UID (then a version key) with an accepted row are rejected. This
    reproduces sequential admission exactly; each round is a distributed
    aggregation and the undecided set is checkpointed to cut lineage.
    """
    checkpoint_root(outputs.sparkSession)
    pre = admission_precheck(outputs, reports, theses)
    rejected_static = pre.filter(F.col("reason").isNotNull()).select(
        "output_id", F.lit(False).alias("accepted"), "reason")
    cand = pre.filter(F.col("reason").isNull()).select("output_id", "analysis_uid", "vkey")
    # Group sizes by aggregation (rows with a NULL key never collide, so they are left out).
    uid_n = (cand.filter(F.col("analysis_uid").isNotNull()).groupBy(F.col("analysis_uid").alias("u"))
             .agg(F.count(F.lit(1)).alias("uid_n")))
    ver_n = (cand.filter(F.col("vkey").isNotNull()).groupBy(F.col("vkey").alias("k"))
             .agg(F.count(F.lit(1)).alias("ver_n")))
    flagged = (cand.join(uid_n, F.col("analysis_uid") == F.col("u"), "left")
               .join(ver_n, F.col("vkey") == F.col("k"), "left")
               .select("output_id", "analysis_uid", "vkey",
                       F.coalesce(F.col("uid_n"), F.lit(1)) == 1, F.coalesce(F.col("ver_n"), F.lit(1)) == 1)
               .toDF("output_id", "analysis_uid", "vkey", "u1", "v1"))
    direct = flagged.filter(F.col("u1") & F.col("v1")).select(
        "output_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"))
    undecided = flagged.filter(~(F.col("u1") & F.col("v1"))).select("output_id", "analysis_uid", "vkey")
    undecided = undecided.checkpoint()
    decided, blocked = [], []
    accepted_keys = None
    while undecided.take(1):
        min_u = undecided.groupBy("analysis_uid").agg(F.min("output_id").alias("min_u"))
        min_v = undecided.groupBy("vkey").agg(F.min("output_id").alias("min_v"))
        ranked = (undecided.join(min_u, undecided["analysis_uid"].eqNullSafe(min_u["analysis_uid"]), "left")
                  .drop(min_u["analysis_uid"])
                  .join(min_v, undecided["vkey"].eqNullSafe(min_v["vkey"]), "left").drop(min_v["vkey"]))
        win = ((F.col("analysis_uid").isNull() | (F.col("output_id") == F.col("min_u")))
               & (F.col("vkey").isNull() | (F.col("output_id") == F.col("min_v"))))
        new_acc = ranked.filter(win).select("output_id", "analysis_uid", "vkey").checkpoint()
        accepted_keys = new_acc if accepted_keys is None else accepted_keys.unionByName(new_acc).checkpoint()
        rest = ranked.filter(~win).select("output_id", "analysis_uid", "vkey")
        acc_u = accepted_keys.select(F.col("analysis_uid").alias("au")).filter(F.col("au").isNotNull()).distinct()
        acc_v = accepted_keys.select(F.col("vkey").alias("av")).filter(F.col("av").isNotNull()).distinct()
        judged = (rest.join(acc_u.withColumn("hit_u", F.lit(True)), F.col("analysis_uid") == F.col("au"), "left")
                  .join(acc_v.withColumn("hit_v", F.lit(True)), F.col("vkey") == F.col("av"), "left")
                  .select("output_id", "analysis_uid", "vkey",
                          (F.col("hit_u").isNotNull() | F.col("hit_v").isNotNull()).alias("blocked"))).checkpoint()
        decided.append(new_acc.select("output_id", F.lit(True).alias("accepted"),
                                      F.lit(None).cast("string").alias("reason")))
        blocked.append(judged.filter("blocked").drop("blocked"))
        undecided = judged.filter("not blocked").drop("blocked")
    out = rejected_static.unionByName(direct)
    for d in decided:
        out = out.unionByName(d)
    # Only an earlier accepted row can have blocked a row, so reasons wait until acceptance is settled.
    for rows in blocked:
        uid_owner = accepted_keys.select(F.col("analysis_uid").alias("au"), F.col("output_id").alias("owner"))
        reasons = rows.join(uid_owner, (F.col("analysis_uid") == F.col("au")) & (F.col("owner") < F.col("output_id")), "left")
        out = out.unionByName(reasons.select(
            "output_id", F.lit(False).alias("accepted"),
            F.when(F.col("owner").isNotNull(), F.lit("duplicate_uid")).otherwise(F.lit("duplicate_version")).alias("reason")))
    return out



def audit_uid_refs(refs: DataFrame, ref: str, held: DataFrame, key: str) -> DataFrame:
    """Distinct values of ``ref`` that can't be followed to ``held``, with the number of rows that carry them.

    A malformed value is ``bad_format`` even where ``held`` has the same text; a well-formed
    one that is absent is ``missing``. Values are counted before the lookup, so the
    join handles each once. NULL passes.
    """
    values = refs.filter(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    bad = values.filter(~uid_ok(F.col("value"))).withColumn("reason", F.lit("bad_format"))
    missing = (values.filter(uid_ok(F.col("value"))).join(held.select(F.col(key).alias("value")), "value", "left_anti")
               .withColumn("reason", F.lit("missing")))
    return bad.unionByName(missing).select("value", "reason", "n")
