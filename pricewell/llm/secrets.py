"""Credentials in texts, told apart by how many owners hold the same value.

Patterns find candidate spans. Each candidate's hash is then counted over
the whole corpus by distinct repositories and owners: a value that many owners
share is an example copied from documentation, one that stays with few owners
and looks random is taken for a live credential. Only built-in expressions are
used; secrets themselves are never written to an intermediate table, only hashes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.llm.tables import saved

#: What can stand between the lines of a private key: white space, also escaped, and the marks of quoted or joined strings.
_BREAK = r"""(?:\\[nrt\\]|[\s"'+,;>#*|])"""
_END_KEY = r"-----END [A-Z ]{0,30}PRIVATE KEY-----"
#: A private key's body: all up to its END line or, if that is missing, its headers and base64 lines; only the last line may be short.
_KEY_BODY = (rf"[^-]*+(?:-(?!----)[^-]*+)*+(?={_END_KEY})"
             rf"|(?:{_BREAK}*+(?:Proc-Type|DEK-Info):[^\r\n\\\"]*+)*+"
             rf"(?:(?:{_BREAK}*+[A-Za-z0-9+/]{{16,}}+={{0,2}})++"
             rf"(?:{_BREAK}++[A-Za-z0-9+/]{{1,15}}+(?:={{1,2}}|(?=[ \t]*(?:[\r\n\"']|\\[nr]|\z))))?)?")
#: Kind, pattern, group that holds the value, least length of the value. Matches of one kind don't overlap.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("github", r"gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{36,}", 0, 40),
    ("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 30),
    ("private_key", rf"-----BEGIN [A-Z ]{{0,30}}PRIVATE KEY-----({_KEY_BODY})(?:{_END_KEY})?", 1, 0),
    ("url_login", r"://[^/\s:@]++:([^/\s:@]{3,}+)@", 1, 3),
)
#: A quick test that every text with a match of any kind passes.
ANY = r"(?i:pass(?:word|wd)|secret|token|api_?key)|AKIA[A-Z0-9]|[0-9a-f]{16}|gh[pousr]_|github_pat_|eyJ|-----BEGIN|://[^/\s:@]++:"
#: From this many distinct owners on, a value is an example; with fewer, but more than one, if it lies in many repositories.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 4, 12
#: A live credential has at least this many different characters.
MIN_CHARACTERS = 6

def row_key() -> Column:
    """Identifies a row by id (null included) and text. Repeated ids with different texts stay apart; repeated rows get the same result."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.col("doc_id").isNull(), "text", F.length("text")).alias("row_key")


def secret_spans(documents: DataFrame, owner: str, repository: Sequence[str]) -> DataFrame:
    """One row per credential: ``row_key`` (see :func:`row_key`), doc_id, ``kind`` (name), ``kind_order``, ``start`` and ``end``
    (code points, end exclusive), ``owners``, ``repositories`` and ``verdict``: live, example or weak.

    ``owner`` names a column of ``documents``, ``repository`` the columns that
    tell repositories apart; a null there is an owner or repository of its own.
    Null and empty texts have no rows.
    """
    found = []
    for k, (kind, pattern, group, _) in enumerate(KINDS):
        whole = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        value = F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
        if kind == "private_key":  # the same key whatever its line breaks
            value = F.transform(value, lambda v: F.regexp_replace(v, _BREAK, ""))
        found.append(F.struct(F.lit(k).alias("kind_order"), F.transform(F.split("text", pattern, -1), F.length).alias("gap"),
                              F.transform(whole, F.length).alias("len"),
                              F.transform(value, lambda v: F.struct(
                                  F.xxhash64(v).alias("hash"), F.length(v).alias("n"),
                                  F.size(F.array_distinct(F.split(v, ""))).alias("chars"))).alias("value")))
    texts = documents.where(F.col("text").rlike(ANY)).select(
        row_key(), "doc_id", "text", F.col(owner).cast("string").alias("owner"),
        F.to_json(F.array(*[F.col(c).cast("string") for c in repository])).alias("repository"))
    kinds = texts.select("row_key", "doc_id", "owner", "repository", F.explode(F.array(*found)).alias("k")).where(F.size("k.len") > 0)
    each = kinds.select("row_key", "doc_id", "owner", "repository", "k.kind_order", F.posexplode(F.arrays_zip(
        F.slice("k.gap", F.lit(1), F.size("k.len")).alias("gap"), F.col("k.len").alias("len"), F.col("k.value").alias("value"))))
    each = each.select("row_key", "doc_id", "owner", "repository", "kind_order", "pos", "col.gap", "col.len", "col.value.*").dropDuplicates(
        ["row_key", "doc_id", "owner", "repository", "kind_order", "pos"])
    along = Window.partitionBy("row_key", "doc_id", "owner", "repository", "kind_order").orderBy("pos")
    least = F.element_at(F.array(*[F.lit(n) for *_, n in KINDS]), F.col("kind_order") + 1)
    spans = saved(each.withColumn("end", F.sum(F.col("gap") + F.col("len")).over(along).cast("int"))
                  .where(F.col("n") >= least)
                  .select("row_key", "doc_id", "owner", "repository", "kind_order", (F.col("end") - F.col("len")).alias("start"), "end", "hash", "chars"), "spans")
    # First to one row per value, owner and repository, so that a value copied everywhere is counted in parts.
    held = spans.groupBy("hash", "owner", "repository").count().groupBy("hash").agg(
        F.count_distinct(F.coalesce("owner", F.lit("\0"))).alias("owners"), F.count("*").alias("repositories"))
    spans = spans.join(saved(held, "owners"), "hash")
    copied = (F.col("owners") >= EXAMPLE_OWNERS) | (F.col("owners") > 1) & (F.col("repositories") >= EXAMPLE_REPOSITORIES)
    verdict = (F.when(copied, "example")
               .when(F.col("chars") >= MIN_CHARACTERS, "live").otherwise("weak"))
    name = F.element_at(F.array(*[F.lit(k) for k, *_ in KINDS]), F.col("kind_order") + 1)
    return spans.select("row_key", "doc_id", name.alias("kind"), "kind_order", "start", "end", "owners", "repositories",
                        verdict.alias("verdict")).dropDuplicates(["row_key", "doc_id", "kind_order", "start"])


def secrets_by_document(documents: DataFrame, owner: str, repository: Sequence[str]) -> DataFrame:
    """Every row's doc_id with ``secrets``, its spans by start and then kind (an empty list if it has none)."""
    spans = secret_spans(documents, owner, repository)
    lists = spans.groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct(
        "start", "kind_order", "end", "kind", "verdict", "owners", "repositories"))).alias("secrets"))
    return documents.select(row_key(), "doc_id").join(saved(lists, "secrets"), "row_key", "left").select(
        "doc_id", F.coalesce("secrets", F.slice(F.array(F.struct(
            F.lit(0).alias("start"), F.lit(0).alias("kind_order"), F.lit(0).alias("end"), F.lit("").alias("kind"),
            F.lit("").alias("verdict"), F.lit(0).cast("long").alias("owners"), F.lit(0).cast("long").alias("repositories"))), 1, 0)).alias("secrets"))


def redact_secrets(documents: DataFrame, owner: str, repository: Sequence[str]) -> DataFrame:
    """``documents`` with each credential replaced: live ones by ``[secret]``, others by ``[example secret]``.

    Overlapping spans become one, which is live if any of them is. Texts without
    a candidate pass through without a shuffle; all rows and columns stay.
    """
    spans = secret_spans(documents, owner, repository)
    by_start = Window.partitionBy("row_key").orderBy("start", "end")
    reach = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    islands = (spans.withColumn("new", (F.coalesce(reach, F.lit(-1)) <= F.col("start")).cast("int"))
               .withColumn("island", F.sum("new").over(by_start))
               .groupBy("row_key", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                             F.max((F.col("verdict") == "live")).alias("live")))
    islands = islands.withColumn("from", F.coalesce(F.lag("end").over(Window.partitionBy("row_key").orderBy("start")), F.lit(0)))
    cuts = saved(islands.groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("start", "end", "from", "live"))).alias("cuts")), "cuts")
    kept = lambda c: F.col("text").substr(c["from"] + 1, c["start"] - c["from"])
    parts = F.transform("cuts", lambda c: F.concat(kept(c), F.when(c["live"], "[secret]").otherwise("[example secret]")))
    tail = F.col("text").substr(F.element_at("cuts", -1)["end"] + 1, F.length("text"))
    suspect = F.coalesce(F.col("text").rlike(ANY), F.lit(False))
    names = documents.columns
    # Renamed so that columns of the input can't clash with those of the join.
    plain = [f"c{i}" for i in range(len(names))]
    rows = documents.where(suspect).select(*[F.col(c).alias(p) for c, p in zip(names, plain)], "text", row_key())
    changed = rows.join(cuts, "row_key", "left").select(*[
        F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.concat(F.array_join(parts, ""), tail)).alias(c)
        if c == "text" else F.col(p).alias(c) for c, p in zip(names, plain)])
    return documents.where(~suspect).union(changed)
