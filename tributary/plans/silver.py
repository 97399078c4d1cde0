"""The cleaned review table and the monthly category trend that reports read.

A review may reach the lake as a bulk file, a staged row and an event. The cleaned table keeps
one row for each review, whole, from the newest kind of source that has it, and then applies the
customers' edits. The trend counts and averages these reviews by category and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.plans.events import REVIEW_COLUMNS, event_spec
from tributary.plans.ingest import decode_event, latest_per_key, topic_source
from tributary.plans.reviews import edits_in_order, staged_reviews, unreadable_dates
from tributary.session import Workspace, new_workspace, read_table
from tributary.sources.topics import read_topic

PLACE = ["timestamp", "partition", "offset", "_place"]


def event_reviews(messages: DataFrame) -> DataFrame:
    """Review records of the messages with their place in the topic and the review table's column names."""
    spec = event_spec("reviews")
    records = decode_event(messages, spec, keep=PLACE[:3], position=PLACE[3])
    return records.withColumnsRenamed({table: payload for payload, table in spec.renames.items()})


def newest_reviews(sources: list[DataFrame]) -> DataFrame:
    """One row for each review id: from the last of ``sources`` that has it, there the one with the greatest place.

    One aggregation chooses for all ids, and each task reduces its rows before the shuffle.
    """
    rows = None
    for age, source in enumerate(sources):
        at = [F.col(c) if c in source.columns else F.lit(None).alias(c) for c in PLACE]
        part = source.select(*REVIEW_COLUMNS, F.lit(age).alias("_source"), *at)
        rows = part if rows is None else rows.unionByName(part)
    chosen = latest_per_key(rows, "review_id", ["_source", *PLACE], [c for c in REVIEW_COLUMNS if c != "review_id"])
    return chosen.select(*REVIEW_COLUMNS)


def with_edits(reviews: DataFrame, edits: DataFrame) -> DataFrame:
    """``reviews`` with the ratings and headlines that their own customers asked for."""
    changes = edits_in_order(edits).withColumnRenamed("_customer", "customer_id")
    edited = reviews.join(changes, ["review_id", "customer_id"], "left").withColumns(
        {"star_rating": F.coalesce("_new_rating", "star_rating"), "review_headline": F.coalesce("_new_headline", "review_headline")}
    )
    return edited.select(*REVIEW_COLUMNS)


def build_silver_reviews(spark: SparkSession, data_dir: str, workspace: Workspace) -> str:
    """Write the cleaned reviews and, beside them, the staged rows left out for their dates. Returns the table's name."""
    staging = read_table(spark, data_dir, "review_staging")
    unreadable_dates(staging).write.format("parquet").saveAsTable(workspace.table("reviews_quarantine"))
    sources = [
        read_table(spark, data_dir, "product_reviews"),
        staged_reviews(staging).where(F.col("review_date").isNotNull()),
        event_reviews(read_topic(spark, topic_source(data_dir), "reviews")),
    ]
    table = workspace.table("reviews")
    with_edits(newest_reviews(sources), read_table(spark, data_dir, "review_edits")).write.format("parquet").saveAsTable(table)
    return table


def category_trend(reviews: DataFrame) -> DataFrame:
    """Reviews and mean rating of each category and month, and of the twelve months up to it.

    Months without reviews between a category's first and last have a row. Reviews without a category or date are left out.
    """
    dated = reviews.where("product_category IS NOT NULL AND review_date IS NOT NULL")
    monthly = dated.groupBy("product_category", F.trunc("review_date", "month").alias("month")).agg(
        F.count("*").alias("comment_count"), F.count("star_rating").alias("_ratings"), F.sum("star_rating").alias("_stars")
    )
    span = monthly.groupBy("product_category").agg(F.expr("explode(sequence(min(month), max(month), interval 1 month))").alias("month"))
    months = span.join(monthly, ["product_category", "month"], "left").fillna(0, ["comment_count", "_ratings", "_stars"])
    year = Window.partitionBy("product_category").orderBy("month").rowsBetween(-11, 0)
    mean = lambda stars, ratings: F.when(ratings > 0, stars / ratings)
    return months.select(
        "product_category",
        "month",
        "comment_count",
        mean(F.col("_stars"), F.col("_ratings")).alias("avg_star"),
        F.sum("comment_count").over(year).alias("comment_count_12m"),
        mean(F.sum("_stars").over(year), F.sum("_ratings").over(year)).alias("avg_star_12m"),
    )


# Runnable jobs over a data folder -------------------------------------------------------


def silver_reviews_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned review table from bulk files, staged rows, events and edits, and read it back."""
    return spark.table(build_silver_reviews(spark, data_dir, new_workspace(spark, "silver")))


def gold_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly trend of each category from the cleaned reviews, and read it back."""
    reviews = spark.table(build_silver_reviews(spark, data_dir, new_workspace(spark, "silver")))
    table = new_workspace(spark, "gold").table("category_trend")
    category_trend(reviews).write.format("parquet").saveAsTable(table)
    return spark.table(table)
