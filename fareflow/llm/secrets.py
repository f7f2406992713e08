"""Find credentials in texts, also those that consist of several parts.

Some secrets show by themselves: a value assigned to a password, an access
identifier, a long hexadecimal string. Others look like ordinary text: a random
string of 40 characters, an account name, an address. Those weak candidates are
reported only where the parts that complete them stand nearby.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.spans import occurrences, with_positions
from fareflow.llm.tables import row_key

SCOPE_CHARS = 300
MIN_VALUE_CHARS = 8
MASK = "[secret]"

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGNED = rf"(?i:password|passwd|secret|token|api_?key){_VALUE}([A-Za-z0-9+/_.=-]+)"

# In the order in which spans with the same start are listed.
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "key": r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "account": rf"\b(?i:user(?:name|_id)?|login|account(?:_id)?|client_?id){_VALUE}[A-Za-z0-9@._-]{{3,}}",
    "endpoint": r"""\bhttps?://[^\s"'<>]+""",
}
STRONG = ("assign", "access", "hex")
# The part that each kind can play in a credential, and the parts that a weak kind needs.
PARTS = {"assign": "secret", "hex": "secret", "key": "secret",
         "access": "identity", "account": "identity", "endpoint": "endpoint"}
NEEDS = {"key": ("identity",), "account": ("secret",), "endpoint": ("identity", "secret")}


def _candidates(text: Column) -> Column:
    """All matches of all patterns, as an array of (kind, i, gap, size, holds)."""
    nothing = F.lit([]).cast("array<struct<kind:int,i:int,gap:int,size:int,holds:boolean>>")

    def of(kind: int, pattern: str) -> Column:
        found = F.transform(occurrences(text, F.lit(pattern)), lambda x: F.struct(
            F.lit(kind).alias("kind"), x["i"], x["gap"], x["size"],
            (F.length(F.regexp_extract(x["match"], ASSIGNED, 1)) >= MIN_VALUE_CHARS
             if pattern == ASSIGNED else F.lit(True)).alias("holds")))
        return F.when(text.rlike(pattern), found).otherwise(nothing)

    return F.concat(*[of(i, p) for i, p in enumerate(PATTERNS.values())])


def find_secrets(documents: DataFrame, text: str = "text", key: str = "doc_id",
                 scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """One row per document: ``key`` and ``spans``, an array of (start, order, end, kind).

    Positions are in characters, ``end`` is exclusive, and spans are sorted by start
    and then by the order of the kinds in ``PATTERNS``. Strong kinds are always
    reported. A weak kind is reported if every part that ``NEEDS`` names for it lies
    within ``scope_chars`` before or after it. Null and empty texts have no spans, and
    every row of a repeated key has its own result.

    This is an interval join of candidates with the scopes around them. As only the
    nearest complement matters, running extremes over the sorted candidates answer it
    without listing pairs.
    """
    names = F.lit(list(PATTERNS))
    numbered = documents.select(F.monotonically_increasing_id().alias("row"),
                                F.col(key).alias("key"), F.col(text).alias("text"))
    found = numbered.select("row", "key", F.explode_outer(
        _candidates(F.col("text"))).alias("c")).select("row", "key", "c.*")
    placed = with_positions(found.repartition("row"), "row", "kind").where(
        "kind is null or holds").withColumn("name", F.get(names, F.col("kind")))
    order = Window.partitionBy("row").orderBy("start", "kind")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(1, Window.unboundedFollowing)

    def near(part: str) -> Column:
        plays = F.col("name").isin([k for k, p in PARTS.items() if p == part])
        last = F.max(F.when(plays, F.col("end"))).over(before)
        following = F.min(F.when(plays, F.col("start"))).over(after)
        return (F.coalesce(F.col("start") - last <= scope_chars, F.lit(False))
                | F.coalesce(following - F.col("end") <= scope_chars, F.lit(False)))

    placed = placed.withColumns({f"near_{p}": near(p) for p in ("identity", "secret")})
    reported = F.col("name").isin(*STRONG)
    for kind, parts in NEEDS.items():
        complete = F.lit(True)
        for part in parts:
            complete = complete & F.col(f"near_{part}")
        reported = reported | ((F.col("name") == kind) & complete)
    span = F.struct("start", F.col("kind").alias("order"), "end", F.col("name").alias("kind"))
    return placed.groupBy("row").agg(
        F.first("key").alias(key),
        F.sort_array(F.collect_list(F.when(reported, span))).alias("spans")).drop("row")


def mask_secrets(documents: DataFrame, text: str = "text", key: str = "doc_id",
                 scope_chars: int = SCOPE_CHARS, mask: str = MASK) -> DataFrame:
    """The documents with every reported span replaced by ``mask``; other texts are unchanged."""
    keyed = documents.withColumn("_row", row_key(F.col(key), F.col(text)))
    spans = find_secrets(keyed, text, "_row", scope_chars).where(F.size("spans") > 0)
    spans = spans.groupBy("_row").agg(F.first("spans").alias("_spans"))
    whole = F.col(text)
    start = F.struct(F.lit([]).cast("array<string>").alias("pieces"),
                     F.lit(0).cast("bigint").alias("at"))
    masked = F.aggregate("_spans", start, lambda a, s: F.when(s["end"] <= a["at"], a).otherwise(
        F.struct(F.when(s["start"] < a["at"], a["pieces"]).otherwise(F.concat(
            a["pieces"], F.array(whole.substr(a["at"] + 1, s["start"] - a["at"])))).alias("pieces"),
            s["end"].alias("at"))),
        lambda a: F.concat(F.array_join(a["pieces"], mask), F.lit(mask),
                           whole.substr(a["at"] + 1, F.length(whole))))
    return keyed.join(spans, "_row", "left").withColumn(
        text, F.when(F.col("_spans").isNotNull(), masked).otherwise(whole)).select(
        documents.columns)
