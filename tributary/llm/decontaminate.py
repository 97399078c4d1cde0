"""Find benchmark passages in training documents by winnowing, with DataFrame functions only.

Texts are compared as sequences of words: runs of ASCII letters and digits and of all
characters beyond ASCII, with A-Z lowered. A benchmark item's windows are its runs of
``WINDOW`` neighbouring words; a shorter item is one window.

Each text is reduced to fingerprints: the smallest hash of a short run of words in every
sliding span. Two texts that share a window always share a fingerprint, so documents without
one are done after a join of fingerprints. In the others every window is looked up, which
extends the hits to all the words they cover. Items shorter than a window are looked up by
runs of their own length.

Results depend on a document's text alone, so they are computed once for equal texts (by a
64-bit hash). Null or empty texts and items have no words; items without an id are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import read_table

WINDOW = 10
#: Words in a fingerprint's run. WINDOW - RUN + 1 neighbouring runs fill a window; the smallest is kept.
RUN = 5

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: str = "text") -> Column:
    """The words of a text; an empty array for a null text."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), CAPITALS, CAPITALS.lower())
    return F.filter(F.split(lowered, BETWEEN_WORDS), lambda w: w != "")


def runs(words: str, n: int) -> str:
    """SQL for the hashes of every n neighbouring words, in order; none if there are fewer words."""
    return f"if(size({words}) >= {n}, transform(sequence(1, size({words}) - {n - 1}), i -> xxhash64(slice({words}, i, {n}))), array())"


def smallest(values: str, n: int) -> str:
    """SQL for the different minima of every n neighbouring values."""
    return f"if(size({values}) >= {n}, array_distinct(transform(sequence(1, size({values}) - {n - 1}), i -> array_min(slice({values}, i, {n})))), array())"


def fingerprints(texts: DataFrame) -> DataFrame:
    """``texts`` (with ``words``) exploded to one row for each fingerprint."""
    return (
        texts.withColumn("_runs", F.expr(runs("words", RUN)))
        .withColumn("fingerprint", F.explode(F.expr(smallest("_runs", WINDOW - RUN + 1))))
        .drop("_runs", "words")
    )


def windows(texts: DataFrame, n: int) -> DataFrame:
    """``texts`` (with ``words``) exploded to ``start`` and ``window`` hash of every n neighbouring words."""
    return texts.select("*", F.posexplode(F.expr(runs("words", n))).alias("start", "window")).drop("words")


def contaminated_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``page`` (the text's hash), ``n_hit`` words and the ``items`` found, for every text that has any."""
    texts = docs.select(F.xxhash64("text").alias("page"), text_words().alias("words"))
    items = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item"), text_words().alias("words"))
    items = items.where("size(words) > 0").distinct()
    # at most WINDOW values, whatever the size of the benchmark
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(WINDOW)).alias("n")).distinct().collect()]

    found = []
    for n in sorted(lengths):
        wanted = windows(items.where(F.size("words") == n if n < WINDOW else F.size("words") >= n), n).select("window", "item").distinct()
        searched = texts
        if n == WINDOW:
            known = fingerprints(items.where(F.size("words") >= n)).select("fingerprint").distinct()
            suspects = fingerprints(texts).join(known, "fingerprint", "left_semi").select("page").distinct()
            searched = docs.select(F.xxhash64("text").alias("page"), "text").join(suspects, "page", "left_semi")
            searched = searched.dropDuplicates(["page"]).select("page", text_words().alias("words"))
        hits = windows(searched, n).join(wanted, "window")
        found.append(hits.select("page", "item", F.struct("start", (F.col("start") + n).alias("end")).alias("span")))
    if not found:
        return texts.select("page", F.lit(0).alias("n_hit"), F.array(F.lit("")).alias("items")).where(F.lit(False))

    hits = found[0]
    for more in found[1:]:
        hits = hits.union(more)
    covered = """aggregate(array_sort(spans), named_struct('n', 0, 'upto', 0),
        (a, s) -> named_struct('n', a.n + greatest(0, s.end - greatest(a.upto, s.start)), 'upto', greatest(a.upto, s.end)), a -> a.n)"""
    grouped = hits.groupBy("page").agg(F.collect_set("span").alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    return grouped.select("page", F.expr(covered).alias("n_hit"), "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no window of the benchmark occurs, with all their columns, which may have any names."""
    found = contaminated_texts(docs.select("text"), benchmark).select(F.col("page").alias("found"))
    paged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("text").alias("page"))
    clean = paged.join(found, F.col("page") == F.col("found"), "left_anti")
    return clean.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark windows, and which items they are from."""
    docs = read_table(spark, data_dir, "documents")
    found = contaminated_texts(docs, read_table(spark, data_dir, "benchmark"))
    counted = docs.select("doc_id", F.xxhash64("text").alias("page"), F.size(text_words()).cast("bigint").alias("n_words"))
    return counted.join(found, "page", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.col("n_hit"), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )
