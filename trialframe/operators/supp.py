"""Supplemental qualifiers (SUPP-- tables) merged into their parent domain.

A qualifier table is long form: ``RDOMAIN, USUBJID, IDVAR, IDVARVAL, QNAM,
QVAL`` (plus ``_row_id``, the record order).  Each distinct ``QNAM`` becomes a
column of the parent.  Subject-level values (blank ``IDVAR``) attach to every
parent row of the subject; record-level values attach to the parent rows
whose ``IDVAR`` column equals ``IDVARVAL``, compared in the parent column's
type.  Where a name repeats for one record the value with the lowest
``_row_id`` wins.

Which columns appear depends on the data, so merging runs one small job over
the distinct ``(IDVAR, QNAM)`` pairs first; everything else stays lazy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.functions.text import cast_like, is_blank, is_missing_text
from trialframe.operators.joins import merge_left
from trialframe.operators.names import qcol
from trialframe.operators.pivot import pivot_first

SUBJECT_KEY = "USUBJID"


@dataclass(frozen=True)
class QualifierPlan:
    """How a domain's qualifiers merge: no merge, by subject, or by record."""

    branch: str
    subject_names: tuple[str, ...] = ()
    record_groups: tuple[tuple[str, tuple[str, ...]], ...] = field(default_factory=tuple)
    blank_names: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        if self.branch == "subject":
            return sorted(self.subject_names)
        out: list[str] = []
        for _, names in self.record_groups:
            out.extend(sorted(names))
        return out


def domain_rows(supp: DataFrame, domain: str | None) -> DataFrame:
    """Qualifier rows whose ``RDOMAIN`` equals ``domain`` exactly (all rows for ``None``)."""
    if domain is None:
        return supp
    return supp.where(qcol("RDOMAIN") == F.lit(domain))


def plan_qualifiers(supp: DataFrame | None, domain: str | None) -> QualifierPlan:
    """Decide the merge branch and the new column names with one small job."""
    if supp is None:
        return QualifierPlan("none")
    rows = domain_rows(supp, domain)
    has_idvar = "IDVAR" in rows.columns
    idvar = qcol("IDVAR") if has_idvar else F.lit(None).cast("string")
    order = qcol("_row_id") if "_row_id" in rows.columns else F.lit(None).cast("long")
    keyed = F.lit(True)
    if has_idvar and "IDVARVAL" in rows.columns:
        keyed = qcol("IDVARVAL").isNotNull()
    usable = qcol(SUBJECT_KEY).isNotNull() & qcol("QNAM").isNotNull() & qcol("QVAL").isNotNull()
    pairs = (
        rows.groupBy(idvar.alias("idvar"), qcol("QNAM").alias("qnam"))
        .agg(
            F.min(order).alias("first_row"),
            F.count_if(usable).alias("n_subject_values"),
            F.count_if(usable & keyed).alias("n_record_values"),
            F.bool_and(is_missing_text(idvar)).alias("blank"),
        )
        .collect()
    )
    if not pairs:
        return QualifierPlan("none")
    blank_names = tuple(
        sorted({p["qnam"] for p in pairs if p["blank"] and p["qnam"] is not None and p["n_subject_values"] > 0})
    )
    if all(p["blank"] for p in pairs):
        return QualifierPlan("subject", blank_names)
    first_seen: dict[str, object] = {}
    names_by_idvar: dict[str, set[str]] = {}
    for p in pairs:
        if p["blank"]:
            continue
        iv = p["idvar"]
        fr = p["first_row"]
        if iv not in first_seen or (fr is not None and (first_seen[iv] is None or fr < first_seen[iv])):
            first_seen[iv] = fr
        names_by_idvar.setdefault(iv, set())
        if p["qnam"] is not None and p["n_record_values"] > 0:
            names_by_idvar[iv].add(p["qnam"])
    ordered = sorted(first_seen, key=lambda v: (first_seen[v] is None, first_seen[v] or 0, v))
    groups = tuple((iv, tuple(sorted(names_by_idvar[iv]))) for iv in ordered)
    return QualifierPlan("record", record_groups=groups, blank_names=blank_names)


def supp_merge_subject(
    parent: DataFrame,
    supp: DataFrame,
    domain: str | None = None,
    names: list[str] | None = None,
) -> DataFrame:
    """Attach subject-level qualifiers to every parent row of the subject.

    Row count is the parent's; parent columns keep their order, followed by
    one column per qualifier name, sorted.  A name equal to a parent column
    gives ``NAME_x`` (parent) and ``NAME_y`` (qualifier).
    """
    rows = domain_rows(supp, domain)
    wide = pivot_first(rows, [SUBJECT_KEY], names=names)
    return merge_left(parent, wide, SUBJECT_KEY)


def record_qualifiers(parent: DataFrame, rows: DataFrame, idvar: str, names) -> DataFrame:
    """Pivot the qualifier rows of one ``IDVAR`` by ``(USUBJID, <idvar>)``."""
    match = {c.lower(): c for c in parent.columns}
    if idvar.lower() not in match:
        raise KeyError(f"IDVAR {idvar!r} names no column of the parent domain")
    target = match[idvar.lower()]
    key_type = parent.schema[target].dataType
    keyed = rows.where(qcol("IDVAR") == F.lit(idvar)).withColumn(
        target, cast_like(qcol("IDVARVAL"), key_type, what=f"IDVARVAL for {idvar}")
    )
    return pivot_first(keyed, [SUBJECT_KEY, target], names=list(names))


def supp_merge_record(
    parent: DataFrame,
    supp: DataFrame,
    domain: str | None = None,
    plan: QualifierPlan | None = None,
    blank_idvar: str = "drop",
) -> DataFrame:
    """Attach record-level qualifiers, one pivot and left join per ``IDVAR``.

    ``IDVAR`` values are taken in order of first appearance.  Rows with blank
    ``IDVAR`` are dropped by default; ``blank_idvar='subject'`` merges them by
    subject first instead.  ``IDVARVAL`` is converted to the type of the
    parent column it names, failing on text that does not convert.
    """
    if blank_idvar not in ("drop", "subject"):
        raise ValueError("blank_idvar must be 'drop' or 'subject'")
    rows = domain_rows(supp, domain)
    plan = plan or plan_qualifiers(rows, None)
    merged = parent
    if blank_idvar == "subject" and plan.blank_names:
        idvar = qcol("IDVAR") if "IDVAR" in rows.columns else F.lit(None).cast("string")
        subject_rows = rows.where(is_missing_text(idvar))
        merged = merge_left(merged, pivot_first(subject_rows, [SUBJECT_KEY], names=list(plan.blank_names)), SUBJECT_KEY)
    for idvar, names in plan.record_groups:
        wide = record_qualifiers(parent, rows, idvar, names)
        key = [c for c in wide.columns[:2]]
        merged = merge_left(merged, wide, key)
    return merged


def supp_merge(
    parent: DataFrame,
    supp: DataFrame | None,
    domain: str,
    plan: QualifierPlan | None = None,
    blank_idvar: str = "drop",
) -> DataFrame:
    """Merge a domain's qualifiers, choosing subject or record merging from the data.

    Absent or empty qualifiers, or none for ``domain``, leave the parent
    unchanged.  If every ``IDVAR`` is null or blank the merge is by subject,
    otherwise by record, where ``blank_idvar`` says what happens to the
    subject-level rows mixed in (see :func:`supp_merge_record`).
    """
    if supp is None:
        return parent
    plan = plan or plan_qualifiers(supp, domain)
    if plan.branch == "none":
        return parent
    if plan.branch == "subject":
        return supp_merge_subject(parent, supp, domain, names=list(plan.subject_names))
    return supp_merge_record(parent, supp, domain, plan=plan, blank_idvar=blank_idvar)


def missing_predicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and blank ``IDVAR`` counts per qualifier table and ``RDOMAIN``.

    ``all_blank`` tells whether that domain's qualifiers merge by subject.
    """
    parts = []
    for name, df in tables.items():
        idvar = qcol("IDVAR") if "IDVAR" in df.columns else F.lit(None).cast("string")
        parts.append(
            df.groupBy(qcol("RDOMAIN").alias("RDOMAIN"))
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_if(idvar.isNull()).alias("n_null"),
                F.count_if(idvar.isNotNull() & is_blank(idvar)).alias("n_blank"),
            )
            .select(F.lit(name).alias("table"), "RDOMAIN", "n_rows", "n_null", "n_blank")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("all_blank", (F.col("n_null") + F.col("n_blank")) == F.col("n_rows"))
