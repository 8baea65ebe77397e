"""Finds secrets in texts and tells live credentials from copied examples by who holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cleanslate.llm.common import saved

#: Kinds in order: name, pattern, group that holds the value, least length of the value.
KINDS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Credentials known by their form: private keys, signed tokens, and logins inside addresses.
FORMS = (
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)", 1, 16),
    ("signed", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 20),
    ("login", r"://[^\s:/@]+:([^\s:/@]+)@", 1, 4),
)
#: Long strings mixing digits with letters of both cases.
OPAQUE = ("opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])"
                    r"(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{24,}", 0, 24)
ALL = (*KINDS, *FORMS, OPAQUE)
HITS = "array<struct<kind:int,gap:int,length:int,valid:boolean,value:long>>"


def hits_of(text: Column, kind: int) -> Column:
    """The matches of a kind's pattern: the gap before each, its length and its value's hash."""
    _, pattern, group, least = ALL[kind]
    every = lambda n: F.regexp_extract_all(text, F.lit(pattern), F.lit(n))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), every(0).alias("hit"),
                         every(group).alias("value"))
    found = F.transform(F.filter(parts, lambda p: p["hit"].isNotNull()), lambda p: F.struct(
        F.lit(kind).alias("kind"), F.length(p["gap"]).alias("gap"), F.length(p["hit"]).alias("length"),
        (F.length(p["value"]) >= least).alias("valid"), F.xxhash64(p["value"]).alias("value")))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(HITS))


def placed(found: DataFrame) -> DataFrame:
    """One row for each span: row, owner, repository, kind, start, end (exclusive) and value.

    Positions are running sums of gaps and lengths, so work grows with the number of matches.
    Opaque strings that touch a span of another kind are left out."""
    hits = found.select("row", "owner", "repository", F.posexplode("hits").alias("at", "hit")).select(
        "row", "owner", "repository", "at", "hit.*").repartition("row")
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("row", "kind").orderBy("at"))
    spans = hits.withColumn("end", end).where("valid").withColumn("start", F.col("end") - F.col("length"))
    opaque = F.col("kind") == len(ALL) - 1
    before = Window.partitionBy("row").orderBy(F.when(opaque, F.col("end")).otherwise(F.col("start")),
                                               (~opaque).cast("int")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reached = F.max(F.when(~opaque, F.col("end"))).over(before)
    return spans.withColumn("reached", reached).where(
        ~opaque | F.col("reached").isNull() | (F.col("reached") <= F.col("start"))).select(
        "row", "owner", "repository", "kind", "start", "end", "value")


def listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    name = F.array(*(F.lit(k[0]) for k in ALL))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", name[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id",
                 widely: int = 3, salts: int = 8) -> DataFrame:
    """Secrets of each text, with how widely their values are copied.

    Base kinds are assignments to password-like names, access key ids and long hexadecimal
    strings.  Private keys, signed tokens, logins in addresses, and opaque mixed-case strings
    outside all other spans are found too.  For every value the whole corpus is asked how many
    owners and repositories hold it: values of `widely` or more owners are copied examples,
    others look live.  A common value's spans are dealt over `salts` join keys.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256, spans (kind:start:end by start, code
    points, end exclusive), live_spans (those that look live), n_live, n_examples and
    most_repositories (of one value).  A null text has no secrets; a null owner counts as one
    owner; every row, repeated or not, gets a result; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = saved(docs.select(
        "doc_id", F.col(owner).alias("owner"), F.col(repository).alias("repository"),
        F.concat(*(hits_of(text, k) for k in range(len(ALL)))).alias("hits"))
        .withColumn("row", F.monotonically_increasing_id()), "matches")
    spans = saved(placed(found.where(F.size("hits") > 0)), "spans")
    held = (spans.select("value", "owner", "repository").distinct()
            .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value").agg((F.count("*") < widely).alias("live"),
                                  F.sum("repositories").alias("repositories"))
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    span = F.struct("start", "kind", "end", "live")
    judged = (spans.withColumn("salt", F.pmod("row", F.lit(salts)).cast("int"))
              .join(held, ["value", "salt"]).groupBy("row")
              .agg(F.array_sort(F.collect_list(span)).alias("all"),
                   F.max("repositories").alias("most_repositories")))
    out = found.select("row", "doc_id").join(judged, "row", "left").withColumn(
        "all", F.coalesce("all", F.array().cast(dict(judged.dtypes)["all"])))
    base = F.filter("all", lambda s: s["kind"] < len(KINDS))
    live = F.filter("all", lambda s: s["live"])
    count = lambda k: F.size(F.filter("all", lambda s: s["kind"] == k)).cast("long")
    return out.select(
        "doc_id", *(count(i).alias(f"n_{k[0]}") for i, k in enumerate(KINDS)),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("all")).alias("spans"),
        listed(live).alias("live_spans"), F.size(live).cast("long").alias("n_live"),
        (F.size("all") - F.size(live)).cast("long").alias("n_examples"),
        F.coalesce("most_repositories", F.lit(0)).alias("most_repositories"))
