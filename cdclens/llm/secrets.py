"""Secrets in documents, and which of them look live.

Assignments, access keys and long hexadecimal strings are found by pattern.  A
pattern can't tell a leaked credential from the one in a manual's example, but
its spread can: what many owners have was copied from somewhere, what only one
owner has is likely to be theirs.  So every candidate value is hashed, and
counted by the repositories and owners that hold it.

All steps are Spark's own operations on columns.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdclens.llm.texts import read_documents, saved

PATTERNS = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
"""Kinds of secrets in their order: pattern, whose group is the value, and the characters that a value must have."""

LIVE = "live"
"""The kind of the spans of values that only one owner has."""
LEAST_VARIETY = 6
"""Different characters in a value that looks live; fillers like xxxxxxxx have fewer."""


def _matches(text: Column, kind: str) -> Column:
    """Each match of a kind: its number, the characters since the match before it, its own, and its value.

    Texts are split where the pattern matches, so pieces and matches alternate.
    """
    pattern = PATTERNS[kind][0]
    found, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for group in (0, 1))
    return F.transform(
        F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("match"), values.alias("value")),
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("number"), F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("size"), F.length(m["value"]).alias("value_size"),
            F.sha2(m["value"], 256).alias("value"), (F.size(F.array_distinct(F.split(m["value"], ""))) >= LEAST_VARIETY).alias("varied"),
        ),
    )


def _listed(spans: Column) -> Column:
    """kind:start:end of each span by start, then kind in order."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """Secrets of each document: counts by kind, places, and those that look live.

    Places are kind:start:end in characters, the end exclusive.  ``base_sha256``
    is the digest of those found by pattern, ``spans`` lists them and the
    ``live`` ones: values that a single owner has.  ``n_copied`` counts secrets
    that several owners have.  Null and empty texts have no secrets; a missing
    owner counts as an owner of its own.  Every row gives one row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hints = {"assign": text.contains("=") | text.contains(":"), "access": text.contains("AKIA"), "hex": F.lit(True)}
    none = F.array().cast("array<struct<kind: string, number: int, gap: int, size: int, value_size: int, value: string, varied: boolean>>")
    matches = F.concat(*(F.when(hint & text.rlike(PATTERNS[kind][0]), _matches(text, kind)).otherwise(none) for kind, hint in hints.items()))
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col(repository).alias("repository"), F.col(owner).alias("owner"), matches.alias("matches")), "secret_matches")

    so_far = Window.partitionBy("row", "kind").orderBy("number")
    spans = rows.select("row", "repository", "owner", F.inline("matches")).withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
    spans = spans.where(reduce(or_, ((F.col("kind") == kind) & (F.col("value_size") >= least) for kind, (_, least) in PATTERNS.items())))
    holders = spans.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = holders.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))

    def span(kind: Column, order: Column, start: Column) -> Column:
        return F.struct(start.alias("start"), order.alias("order"), kind.alias("kind"), F.col("end"))

    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind")).cast("int")
    live = (F.col("owners") == 1) & F.col("varied")
    of_row = spans.join(spread, "value").groupBy("row").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.collect_list(span(F.col("kind"), order, F.col("end") - F.col("size"))).alias("base"),
        F.collect_set(F.when(live, span(F.lit(LIVE), F.lit(len(PATTERNS) + 1), F.col("end") - F.col("value_size")))).alias("live"),
        F.count_if(F.col("owners") > 1).alias("n_copied"),
        F.max("repositories").alias("most_repositories"),
    )
    count = [F.coalesce(F.col(f"n_{name}"), F.lit(0)).cast("long").alias(f"n_{name}") for name in (*PATTERNS, "copied")]
    return rows.select("row", "doc_id").join(of_row, "row", "left").select(
        "doc_id", *count[:-1],
        F.sha2(F.coalesce(_listed(F.col("base")), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(_listed(F.concat("base", "live")), F.lit("")).alias("spans"),
        F.coalesce(F.size("live"), F.lit(0)).cast("long").alias("n_live"), count[-1], F.coalesce("most_repositories", F.lit(0)).alias("most_repositories"),
    )


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in all documents, with each document as a repository of the source that owns it."""
    return secret_scan(read_documents(spark, tables))
