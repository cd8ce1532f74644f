"""Finding credentials, also those whose parts stand apart.

Strong patterns count wherever they occur: an assignment to a password-like
name, an access identifier, a long hexadecimal string. Weak ones, a bare secret
key or a service address, are common in harmless text. They are reported only
when complementary parts lie within the same scope, a number of characters: a
secret needs an access identifier, an address needs an identifier and a secret.

The parts of a text are joined by one ordered pass over its spans that carries
the nearest complement on either side, so no pairs are formed. Positions count
code points and ends are exclusive. Null texts are empty; each row is judged on
its own, also when rows repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgrid.llm.corpus import read_corpus

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# In order of rank: kind, pattern, and what a match must fulfil.
STRONG = (
    ("assign", ASSIGN, lambda m: F.char_length(F.regexp_extract(m, ASSIGN, 2)) >= 8),
    ("access", r"AKIA[A-Z0-9]{12,}", None),
    ("hex", r"[0-9a-f]{32,}", None),
)
WEAK = (
    ("key", r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", None),
    ("endpoint", r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?", None),
)
SCOPE = 400
KINDS = [k for k, *_ in (*STRONG, *WEAK)]


def _pieces(text: Column, matches: Column, pattern: str, keep, rank: int) -> Column:
    """For each match: the length of the text before it since the last match, its own, and whether it counts."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    return F.transform(matches, lambda m, i: F.struct(
        F.lit(rank).alias("rank"), i.alias("nth"), F.get(gaps, i).alias("gap"), F.char_length(m).alias("length"),
        (keep(m) if keep else F.lit(True)).alias("counts")))


def text_parts(documents: DataFrame) -> DataFrame:
    """Every match in ``documents`` (doc_id, text) as row, doc_id, kind rank, start and end.

    A row without matches appears once, without a rank.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern, _ in STRONG:
        rows = rows.withColumn(kind, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    for kind, pattern, _ in WEAK:  # worth a search only next to an identifier
        rows = rows.withColumn(kind, F.when(F.size("access") > 0, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
                               .otherwise(F.array().cast("array<string>")))
    none = F.array().cast("array<struct<rank:int,nth:int,gap:int,length:int,counts:boolean>>")
    found = F.concat(*[F.when(F.size(kind) > 0, _pieces(F.col("text"), F.col(kind), pattern, keep, rank)).otherwise(none)
                       for rank, (kind, pattern, keep) in enumerate((*STRONG, *WEAK))])
    parts = rows.select("row", "doc_id", F.inline_outer(found))
    offset = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row", "rank").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0))
    return (parts.withColumn("end", offset).withColumn("start", F.col("end") - F.col("length"))
            .select("row", "doc_id", "rank", "start", "end", "counts"))


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Keep the parts that count: strong ones, and weak ones whose complements lie within ``scope``."""
    access, key, endpoint = (KINDS.index(k) for k in ("access", "key", "endpoint"))
    ahead = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("rank")).rowsBetween(Window.unboundedPreceding, 0)

    def near(which: Column) -> Column:
        """Whether a part that fulfils ``which`` begins or ends within the scope."""
        before = F.last(F.when(which, F.col("end")), ignorenulls=True).over(ahead)
        after = F.last(F.when(which, F.col("start")), ignorenulls=True).over(back)
        return F.coalesce(F.col("start") - before <= scope, F.lit(False)) | F.coalesce(after - F.col("end") <= scope, F.lit(False))

    # Text of an identifier is no secret that belongs to it.
    reached = F.max(F.when(F.col("rank") == access, F.col("end"))).over(ahead)
    follows = F.last(F.when(F.col("rank") == access, F.col("start")), ignorenulls=True).over(back)
    apart = F.coalesce(reached <= F.col("start"), F.lit(True)) & F.coalesce(follows >= F.col("end"), F.lit(True))
    with_id = parts.withColumns({"has_id": near(F.col("rank") == access) & apart, "apart": apart})
    is_secret = F.col("counts") & F.col("apart") & ((F.col("rank") == KINDS.index("assign")) | (F.col("rank") == key) & F.col("has_id"))
    linked = with_id.withColumn("has_secret", near(is_secret))
    weak = F.when(F.col("rank") == key, F.col("has_id")).when(F.col("rank") == endpoint, F.col("has_id") & F.col("has_secret"))
    return linked.withColumn("counts", F.col("counts") & F.coalesce(weak, F.lit(True))).drop("has_id", "apart", "has_secret")


def find_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """doc_id and ``found``, the sorted spans (start, rank of the kind, end) of every row of ``documents``."""
    span = F.when(F.col("counts"), F.struct("start", "rank", "end"))
    return (link_parts(text_parts(documents), scope).groupBy("row")
            .agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(span)).alias("found")).drop("row"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every stored document: counts and a hash of the strong spans, and all spans as text."""
    found = find_secrets(read_corpus(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.lit(KINDS)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    strong = F.filter("found", lambda s: s["rank"] < len(STRONG))
    count = lambda rank: F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{kind}") for k, (kind, *_) in enumerate(STRONG)],
                        F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
