"""Credentials in texts, and how widely each value is copied across the corpus.

Three patterns find assignments, access keys and hexadecimal keys.  A wider
pattern proposes any long token with letters and digits.  The values of all of
them are counted over the whole corpus by distinct repositories and owners: a
value that many owners hold is an example copied from documentation, while one
that few owners hold looks like a live credential and gets a span of kind
``live``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9_-]{20,}"
KINDS = ("assign", "access", "hex", "live")
# Appending copies an array, so matches are gathered in blocks of this many.
BLOCK = 256


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Every match as (start, order, end, value), in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    empty = F.lit([]).cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        one = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                       pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(one)).alias("out"))

    def block_step(state: Column, block: Column) -> Column:
        return F.aggregate(block, F.struct(state["at"].alias("at"), empty.alias("out")), step, lambda s: F.struct(
            s["at"].alias("at"), F.concat(state["out"], F.array(s["out"])).alias("out")))

    def located(pairs: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(BLOCK)),
                             lambda first: F.slice(pairs, first, BLOCK))
        none = F.array().cast("array<array<struct<start:int,kind:int,end:int,value:string>>>")
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), none.alias("out")), block_step,
                           lambda s: F.flatten(s["out"]))
    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    # As an argument of a function over an array, the pairs are computed once and not per block.
    spans = F.flatten(F.transform(F.array(pairs), located))
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def _value(match: Column) -> Column:
    return F.regexp_extract(match, ASSIGN, 2)


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, repository: str, owner: str, most_owners: int = 3) -> DataFrame:
    """Spans of credentials in every row of ``docs`` (doc_id, text and the two named columns).

    Returns doc_id, base (spans of the three patterns), live (values that at
    most ``most_owners`` distinct owners hold), shared (number of values in
    the text that more owners hold) and reused (number of live values that an
    owner keeps in several repositories, so a leak reaches further).  A span is (start, kind, end), in code
    points, its kind an index into ``KINDS``.

    Null texts count as empty and give no spans.  Rows may repeat a doc_id or
    lack it; each keeps its own result.  A null owner counts as one owner,
    a null repository as one repository.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    assign = F.filter(_matches(text, ASSIGN, "assign"), lambda s: F.length(_value(s["value"])) >= 6)
    tokens = F.filter(_matches(text, TOKEN, "live"),
                      lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]"))
    found = docs.select("doc_id", F.col(repository).cast("string").alias("repository"),
                        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                        F.concat(assign, _matches(text, ACCESS, "access"), _matches(text, HEX, "hex")).alias("base"),
                        tokens.alias("tokens"))
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    values = F.transform("base", lambda s: F.struct(
        (s["end"] - F.length(_inner(s))).alias("start"), F.lit(3).alias("kind"), s["end"].alias("end"),
        _inner(s).alias("value")))
    candidates = (found.select("row", "repository", "owner", F.explode(F.concat(values, "tokens")).alias("span"))
                  .select("row", "repository", "owner", "span.start", "span.end",
                          F.sha2("span.value", 256).alias("value")))
    holders = (candidates.select("value", "owner", "repository").distinct()
               .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
               .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    live = F.col("owners") <= most_owners
    span = F.struct("start", F.lit(KINDS.index("live")).alias("kind"), "end")
    verdicts = (candidates.join(holders, "value").groupBy("row")
                .agg(F.collect_set(F.when(live, span)).alias("live"), F.size(F.collect_set(F.when(~live, span))).alias("shared"),
                     F.size(F.collect_set(F.when(live & (F.col("repositories") > F.col("owners")), span))).alias("reused")))
    none = F.lit([]).cast("array<struct<start:int,kind:int,end:int>>")
    bare = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                                  s["end"].alias("end")))
    return (found.select("row", "doc_id", bare.alias("base")).join(verdicts, "row", "left")
            .select("doc_id", "base", F.coalesce("live", none).alias("live"),
                    F.coalesce("shared", F.lit(0)).alias("shared"),
                    F.coalesce("reused", F.lit(0)).alias("reused")))


def _inner(span: Column) -> Column:
    """The credential itself: the assigned value, or the whole match."""
    return F.when(span["kind"] == 0, _value(span["value"])).otherwise(span["value"])


def _count(kind: int) -> Column:
    """Number of base spans of one kind.  (A lambda's second parameter would be the place in the array.)"""
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of credentials in every document, with those that look live."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_secrets(docs, repository="doc_id", owner="source")
    return found.select("doc_id", *map(_count, range(3)), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.concat("base", "live")).alias("spans"), F.col("shared").alias("n_shared"),
                        F.col("reused").alias("n_reused"))
