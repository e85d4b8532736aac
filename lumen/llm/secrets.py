"""Secret scan that tells live credentials from widely copied examples.

Three patterns find assigned secrets, access keys and long hex strings.  Beyond them, any
long opaque value is a candidate; whether it is a secret depends on who else has it.  The
hash of every candidate is counted over the distinct repositories and owners that hold it in
the whole corpus: a value copied by many owners, or into many repositories of one, is an
example from documentation; one that stays in a few places looks like a live credential.

Everything runs on native column functions.  Hot values are counted in two steps that are
both combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.llm.common import keeps_names, let, stored
from lumen.sources.tables import read_table

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
OPAQUE = r"[A-Za-z0-9+/_=-]{20,}"
MAX_OWNERS = 2  # a value held by more owners is taken for a copied example
MAX_REPOSITORIES = 10  # so is one in more repositories, whoever owns them
KINDS = ("assign", "access", "hex", "live")  # in the order in which equal starts are listed

_SPAN = "array<struct<start:int,kind_no:int,end:int,value:string>>"


def _spans(text: Column, pattern: str, kind: str, group: int, least: int) -> Column:
    """Matches of ``pattern`` as spans in code points; ``group`` is the secret value.

    The pieces between the matches give their places: a match starts after all pieces and
    matches before it.
    """
    def placed(found: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
        value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
        rows = F.arrays_zip(found.alias("whole"), value.alias("value"), between.alias("gap"))
        walked = F.aggregate(
            rows, F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("out")),
            lambda acc, x: F.when(x["whole"].isNull(), acc).otherwise(F.struct(
                (acc["at"] + x["gap"] + F.length(x["whole"])).alias("at"),
                F.concat(acc["out"], F.array(F.struct(
                    (acc["at"] + x["gap"]).alias("start"),
                    F.lit(KINDS.index(kind)).alias("kind_no"),
                    (acc["at"] + x["gap"] + F.length(x["whole"])).alias("end"),
                    x["value"].alias("value")))).alias("out"))),
            lambda acc: acc["out"])
        return F.filter(walked, lambda x: F.length(x["value"]) >= least)

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), let(found, placed)).otherwise(F.array().cast(_SPAN))


def _overlaps(spans: Column, other: Column) -> Column:
    return F.exists(spans, lambda x: (x["start"] < other["end"]) & (other["start"] < x["end"]))


def find_candidates(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs``, with ``base`` (certain) and ``maybe`` (opaque) spans.

    Opaque values mix letters and digits and do not overlap a base span.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.array_sort(F.concat(_spans(text, ASSIGNED, "assign", 2, 6),
                                 _spans(text, ACCESS, "access", 0, 20),
                                 _spans(text, HEX, "hex", 0, 24)))
    maybe = F.filter(_spans(text, OPAQUE, "live", 0, 20), lambda x: (
        x["value"].rlike("[0-9]") & x["value"].rlike("[A-Za-z]")))
    return docs.select(*keep, base.alias("base"), maybe.alias("maybe")).withColumn(
        "maybe", F.filter("maybe", lambda x: ~_overlaps(F.col("base"), x)))


def value_owners(values: DataFrame) -> DataFrame:
    """``hash, repositories, owners``: how many distinct ones hold each hashed value.

    ``values`` has ``hash, repository, owner``.
    """
    pairs = values.groupBy("hash", "repository", "owner").agg(F.lit(1).alias("one"))
    by_owner = pairs.groupBy("hash", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("hash").agg(F.sum("n").alias("repositories"),
                                        F.count("*").alias("owners"))


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 max_owners: int = MAX_OWNERS,
                 max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """``doc_id, base, live, copied``: spans of every row of ``docs`` that has any.

    ``live`` holds opaque values of at most ``max_owners`` owners and ``max_repositories``
    repositories, and ``copied`` those of more of either.  Each span is (start, kind_no, end,
    value).  Null owners count as one owner.  Rows with one ``doc_id`` are told apart by their
    text.
    """
    named = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"),
                        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"))
    found = stored(find_candidates(
        named, ["doc_id", "text_hash", "repository", "owner"]
    ).where("size(base) > 0 or size(maybe) > 0"), "secret-candidates")
    values = found.select("doc_id", "text_hash", "repository", "owner",
                          F.explode("maybe").alias("span")).withColumn(
        "hash", F.sha2(F.col("span.value"), 256))
    few = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    judged = values.join(value_owners(values), "hash").groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set(F.when(few, F.col("span")))).alias("live"),
        F.array_sort(F.collect_set(F.when(~few, F.col("span")))).alias("copied"))
    none = F.array().cast(_SPAN)
    bare = found.select("doc_id", "text_hash", "base").dropDuplicates(["doc_id", "text_hash"])
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("doc_id", "text_hash")]
    return bare.alias("l").join(judged.alias("r"), same, "left").select(
        "l.doc_id", "l.text_hash", "l.base", F.coalesce("r.live", none).alias("live"),
        F.coalesce("r.copied", none).alias("copied"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*(F.lit(kind) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(kinds, x["kind_no"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def with_spans(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the spans of :func:`scan_secrets` in ``_base`` and ``_live``.

    ``docs`` has the hash of its text in ``_text``, so that texts need not move for this join.
    """
    spans = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                         F.col("base").alias("_base"), F.col("live").alias("_live"))
    same = docs["doc_id"].eqNullSafe(spans["_id"]) & (docs["_text"] == spans["_hash"])
    none = F.array().cast(_SPAN)
    return docs.join(spans, same, "left").drop("_id", "_hash").withColumns({
        "_base": F.coalesce("_base", none), "_live": F.coalesce("_live", none)})


@keeps_names
def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret span replaced by ``mark``, and ``n_chars`` brought in line.

    All rows and columns stay; copied examples are left as they are.
    """
    def cut(spans: Column, text: Column) -> Column:
        walked = F.aggregate(
            spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
            lambda acc, x: F.struct(
                F.greatest(acc["at"], x["end"]).alias("at"),
                F.when(x["end"] <= acc["at"], acc["out"]).otherwise(F.concat(
                    acc["out"], F.substring(text, acc["at"] + 1, F.greatest(
                        F.lit(0), x["start"] - acc["at"])), F.lit(mark))).alias("out")),
            lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
        return F.when(F.size(spans) > 0, walked).otherwise(text)

    marked = with_spans(docs.withColumn("_text", F.xxhash64("text")), scan_secrets(docs))
    text = let(F.array_sort(F.concat("_base", "_live")), lambda s: cut(s, F.col("text")))
    clean = marked.withColumn("text", text)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of each base kind, their digest, and all spans as text."""
    marked = with_spans(docs.select("doc_id", F.xxhash64("text").alias("_text")), scan_secrets(docs))
    kinds = F.transform("_base", lambda x: x["kind_no"])
    return marked.select(
        "doc_id", *((F.size(kinds) - F.size(F.array_remove(kinds, no))).cast("long").alias(
            f"n_{kind}") for no, kind in enumerate(KINDS[:3])),
        F.sha2(_listed(F.col("_base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("_base", "_live"))).alias("spans"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every row of the documents table, with sources as their owners."""
    return secret_report(read_table(spark, base_dir, "documents"))
