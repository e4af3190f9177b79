"""Resolving "not modified" revisits of a web archive.

A crawler that gets a 304 answer stores a revisit record without a body.  Each
such record is matched, by canonical URL, to the latest full response captured
before it.  If the validators agree, the record takes over that response's body
and its headers, updated with those that a 304 answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialframe.llm.tables import one_row_per_id, stored

# Headers that a 304 answer leaves as stored (RFC 9111, section 3.2).
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te",
    "trailer", "transfer-encoding", "upgrade",
)
# Query parameters that name a visit's origin, not a page.
TRACKING = r"(utm_[a-z]+|gclid|fbclid|ref)"


def canonical_url(url: str | Column) -> Column:
    """One spelling for the URLs of a page.

    Scheme, ``www.``, default port, fragment, tracking parameters and a final slash go,
    the host is lower-cased and the parameters are sorted.
    """
    text = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(text, r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\d*\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&")
    query = F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(rf"(?i)^{TRACKING}(=|$)")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def parsed_headers(block: str | Column) -> Column:
    """The ``name, value`` pairs of an HTTP header block, names lower-cased."""
    lines = F.filter(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda x: x.rlike(r"^[^\s:]+:"))
    return F.transform(
        lines,
        lambda x: F.struct(
            F.lower(F.substring_index(x, ":", 1)).alias("name"), F.trim(F.regexp_replace(x, r"^[^:]+:", "")).alias("value")
        ),
    )


def _header(headers: str, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: h["name"] == name), F.lit(0))["value"]


def _earlier_response(rows: DataFrame, slices: int) -> DataFrame:
    """``record_id, source`` for every revisit: the latest full response with an earlier time.

    Time is cut into slices of about equal numbers of captures, so that the captures
    of one URL, however many, are spread over tasks.  Each slice passes its last
    response on to later ones.
    """
    steps = [(i + 1) / slices for i in range(slices - 1)]
    bounds = rows.agg(F.percentile_approx("at", steps, 10 * slices)).first()[0] or []
    edges = F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<long>")
    rows = rows.withColumn("slice", F.size(F.filter(edges, lambda b: b < F.col("at"))))
    response = F.when(F.col("full"), F.struct("at", "record_id"))
    before = Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    passed = (
        rows.groupBy("url", "slice").agg(F.max(response).alias("last")).withColumn("passed", F.max("last").over(before))
    ).drop("last")
    within = Window.partitionBy("url", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("near", F.max(response).over(within))
        .where("NOT full")
        .join(passed, ["url", "slice"])
        .select("record_id", F.coalesce("near", "passed")["record_id"].alias("source"))
    )


def resolve_revisits(captures: DataFrame, slices: int = 64) -> DataFrame:
    """``record_id, url, status, source_id, headers, payload`` for every revisit record.

    ``captures`` has ``record_id`` (unique), ``record_type`` (``response`` or
    ``revisit``), ``target_uri``, ``captured_at`` (timestamp), ``http_header`` (the raw
    header block) and ``payload``.  A response with HTTP status 200 is full.

    ``status`` is ``resolved``; ``mismatch`` if the latest earlier response has another
    entity tag (compared weakly) or, without a tag in the revisit, another
    modification date, or if only one of the two has any validator; or
    ``no-response`` if there is none earlier.  Only resolved records get headers and
    payload.

    Records captured at the same time are not earlier.  Rows without an id are left
    out; those without a URL or time stay unresolved.  Of rows that repeat an id the
    greatest counts.  Other columns are ignored.
    """
    columns = ["record_type", "target_uri", "captured_at", "http_header", "payload"]
    records = one_row_per_id(captures, "record_id", *columns)
    full = (F.col("record_type") == "response") & F.col("http_header").rlike(r"^HTTP/\S+ 200\b")
    revisit = F.col("record_type") == "revisit"
    rows = records.where(revisit | full).select(
        "record_id",
        canonical_url("target_uri").alias("url"),
        F.unix_micros("captured_at").alias("at"),
        F.coalesce(full, F.lit(False)).alias("full"),
    )
    rows = stored(rows, "captures")
    sources = _earlier_response(rows.where("url IS NOT NULL AND at IS NOT NULL"), slices)

    revisits = records.where(revisit).select(
        "record_id", canonical_url("target_uri").alias("url"), parsed_headers("http_header").alias("new")
    )
    responses = records.where(full).select(
        F.col("record_id").alias("source"), parsed_headers("http_header").alias("old"), "payload"
    )
    joined = revisits.join(sources, "record_id", "left").join(responses, "source", "left")

    tag = [F.regexp_replace(_header(h, "etag"), r"^W/", "") for h in ("new", "old")]
    date = [_header(h, "last-modified") for h in ("new", "old")]
    agrees = (
        F.when(tag[0].isNotNull(), tag[0].eqNullSafe(tag[1]))
        .when(date[0].isNotNull(), date[0].eqNullSafe(date[1]))
        .otherwise(tag[1].isNull() & date[1].isNull())
    )
    status = F.when(F.col("source").isNull(), "no-response").when(agrees, "resolved").otherwise("mismatch")
    changed = F.filter("new", lambda h: ~h["name"].isin(*KEPT_HEADERS))
    names = F.transform(changed, lambda h: h["name"])
    merged = F.concat(F.filter("old", lambda h: ~F.array_contains(names, h["name"])), changed)
    resolved = F.col("status") == "resolved"
    return joined.withColumn("status", status).select(
        "record_id",
        "url",
        "status",
        F.col("source").alias("source_id"),
        F.when(resolved, merged).alias("headers"),
        F.when(resolved, F.col("payload")).alias("payload"),
    )
