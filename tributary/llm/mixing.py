"""Mix the sources of a corpus in given proportions, to the word, with DataFrame functions only.

Each source gets a target number of words. Every document has a random place, a hash of its id
and text, so a source's documents in order of place are a shuffled pass over it. As many whole
passes are taken as the target holds. Of one more pass, documents are taken from the front up to
a cut: running sums of their words find it, and the last document is cut after the word that
fills the target.

The running sums are distributed: places are dealt to ranges of equal width, each range is
sorted by itself, and the sums of the ranges before it are added. A source of any size is thus
spread over ``2 ** RANGE_BITS`` ranges. The cut is all that a later pass over the texts has to know, so no text
is shuffled.

Words are runs of characters other than ASCII white space. A null text has none. Documents with a
null source form a source of their own. Equal rows of a source share a place; if the cut falls on
them, each gives the same number of words. Without documents the result is empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.session import fresh_path, read_table

RANGE_BITS = 12
#: All targets together, as a share of the corpus, and the most passes over one source.
SHARE, MOST_PASSES = 1.5, 2.0
#: Weights of the sources in order of their names, over and over.
WEIGHTS_IN_TURN = (3, 1, 2)

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"
AFTER_WORD = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def word_count(text: str = "text") -> Column:
    """The number of words of a text, without a list of them."""
    return F.coalesce(F.length(F.translate(F.regexp_replace(text, WORD, "x"), WHITE_SPACE, "")), F.lit(0)).cast("bigint")


def random_place(seed: int, key: str = "doc_id", text: str = "text") -> Column:
    """A place from 0 to 2 ** 63 - 1 that depends on the row's id and text alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 1)


def weights_in_turn(sources: DataFrame, weights: Sequence[float] = WEIGHTS_IN_TURN) -> DataFrame:
    """``sources`` with a ``weight`` for each: the given ones in turn, by the code points of ``source``, null last."""
    spark, path = sources.sparkSession, fresh_path(sources.sparkSession, "source-order")
    sources.orderBy(F.col("source").asc_nulls_last()).withColumn("_at", F.monotonically_increasing_id()).write.parquet(path)
    ordered = spark.read.parquet(path).withColumn("_part", F.shiftright("_at", 33))
    # one row for each part of the sorted sources: how many come before it
    counts = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    before = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    turn = (F.col("_before") + F.col("_at") - F.shiftleft("_part", 33)) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    return ordered.join(before, "_part").withColumn("weight", weight).drop("_at", "_part", "_before")


def source_targets(sources: DataFrame, share: float = SHARE, most_passes: float = MOST_PASSES) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: ``share`` of all words, by weight.

    No source gets more than ``most_passes`` times its size; what that leaves goes to the others by weight.
    """
    most = F.col("source_size") * most_passes
    level, capped = 0.0, -1
    while True:
        full = most < level * F.col("weight")
        row = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, most).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.count_if(full)
        ).first()
        if row[3] == capped or not row[2]:
            return sources.withColumn("target", F.least(most, F.col("weight") * level))
        level, capped = (share * row[0] - row[1]) / row[2], row[3]


def mixture(places: DataFrame, targets: DataFrame) -> DataFrame:
    """What to take from each source: whole ``passes``, and of one more all places before ``cut`` and ``cut_words`` at it.

    ``places`` has ``source``, ``size`` and ``place`` of every document, ``targets`` one row for each source.
    """
    plan = targets.withColumn("passes", F.when(F.col("source_size") > 0, F.expr("floor(target) div source_size")).otherwise(0))
    rest = F.floor("target") - F.col("passes") * F.col("source_size")
    plan = plan.withColumn("_rest", rest).withColumn("_source", F.struct("source"))

    # a struct equals another one with the same null inside
    ranged = places.select(F.struct("source").alias("_source"), F.shiftright("place", 63 - RANGE_BITS).alias("_range"), "place", "size")
    ranges = ranged.groupBy("_source", "_range").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("_source").orderBy("_range")
    ranges = ranges.withColumn("_before", F.sum("_words").over(earlier) - F.col("_words"))
    in_range = Window.partitionBy("_source", "_range").orderBy("place")
    lower = F.coalesce(F.sum("size").over(in_range.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    upper = F.sum("size").over(in_range.rangeBetween(Window.unboundedPreceding, 0))
    summed = ranged.select("*", lower.alias("_lower"), upper.alias("_upper")).join(ranges, ["_source", "_range"])
    reached = summed.join(plan.select("_source", "_rest"), "_source").withColumn("_left", F.col("_rest") - F.col("_before"))
    cuts = reached.where("_lower <= _left AND _left < _upper").groupBy("_source").agg(
        F.min("place").alias("cut"), F.min(F.expr("(_left - _lower) * size div (_upper - _lower)")).alias("cut_words")
    )
    return plan.join(cuts, "_source", "left").drop("_source", "_rest")


def in_last_pass(whole: Column | int) -> Column:
    """``whole`` before the cut, ``cut_words`` at it, and 0 behind it."""
    whole = whole if isinstance(whole, Column) else F.lit(whole)
    return F.when(F.col("place") < F.col("cut"), whole).when(F.col("place") == F.col("cut"), F.col("cut_words")).otherwise(0)


def mixed_documents(docs: DataFrame, plan: DataFrame, seed: int = 0, source: str = "source", text: str = "text") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``plan`` takes it, the last one of a source cut short.

    ``seed`` is the one the plan's places were made with. Documents before the cut come once more than after it.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    placed = docs.select(row, F.struct(F.col(source).alias("source")).alias("_source"), random_place(seed, text=text).alias("place"))
    plan = plan.select(F.struct("source").alias("_source"), "passes", "cut", "cut_words")
    repeated = placed.join(plan, "_source").withColumn("_last", in_last_pass(1))
    times = F.col("passes") + F.least("_last", F.lit(1))
    repeated = repeated.withColumn("_pass", F.explode(F.when(times > 0, F.sequence(F.lit(1), times))))
    shortened = F.array_join(F.slice(F.split(F.col(f"row.`{text}`"), AFTER_WORD), F.lit(1), F.col("cut_words").cast("int")), "")
    cut_here = (F.col("place") == F.col("cut")) & (F.col("_pass") > F.col("passes"))
    return repeated.select(
        *[F.when(cut_here, shortened).otherwise(F.col(f"row.`{c}`")).alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    )


def measured_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size`` and ``place`` of every document, written once so that texts are read once."""
    path = fresh_path(docs.sparkSession, "document-sizes")
    docs.select("doc_id", "source", word_count().alias("size"), random_place(seed).alias("place")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def source_sizes(places: DataFrame) -> DataFrame:
    """``source`` and ``source_size`` in words."""
    return places.groupBy("source").agg(F.sum("size").alias("source_size"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    places = measured_documents(read_table(spark, data_dir, "documents"))
    plan = mixture(places, source_targets(weights_in_turn(source_sizes(places)))).withColumn("_source", F.struct("source")).drop("source")
    taken = F.col("passes") * F.col("size") + in_last_pass(F.col("size"))
    return places.withColumn("_source", F.struct("source")).join(plan, "_source").select(
        "doc_id", "size", "source_size", "target", taken.cast("bigint").alias("taken")
    )
