"""Product review tables: bulk load by category, staged inserts, customer edits and merges.

The reviews table is a versioned table (see ``tributary.operators.versioned``), so
inserts, updates and merges each become one snapshot holding only the rows they change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.dates import parse_date
from tributary.functions.json import encode_row
from tributary.operators.ratings import load_rating_model, predict_ratings, train_rating_model
from tributary.operators.relational import group_count_avg, project, where_equal, with_position
from tributary.operators.tables import create_table, create_table_as, insert_by_position
from tributary.operators.versioned import VersionStore
from tributary.plans.events import REVIEW_COLUMNS, REVIEW_SCHEMA
from tributary.session import fresh_path, new_workspace, read_table
from tributary.sources.files import read_partitions
from tributary.sources.topics import TopicSource, write_topic

BULK_CATEGORIES = ["Apparel", "Camera", "PC", "Software", "Video"]
REVIEWS = "reviews"


def staged_reviews(staging: DataFrame) -> DataFrame:
    """Staged review rows with their date text converted to dates (bad text gives null)."""
    return staging.withColumn("review_date", parse_date(F.col("review_date")))


def unreadable_dates(staging: DataFrame) -> DataFrame:
    """Staged rows whose date text is missing or not an exact ``yyyy-MM-dd`` date."""
    return staging.where(parse_date(F.col("review_date")).isNull()).select(
        "review_id", F.col("review_date").alias("review_date_text")
    )


def edits_in_order(edits: DataFrame) -> DataFrame:
    """The effective change per review: last non-null rating and headline among matching requests.

    Exactly repeated requests count once. Requests apply by ``requested_at`` (null
    first), then ``request_id``. The result is keyed by review_id and the request's
    customer id read as a decimal integer; the merge then matches it to reviews, so a
    request naming the wrong customer or an unknown review changes nothing.
    """
    matched = edits.dropDuplicates().withColumn("_customer", F.expr("try_cast(customer_id AS BIGINT)"))
    order = [F.col("requested_at").asc_nulls_first(), F.col("request_id").asc()]
    w = Window.partitionBy("review_id", "_customer").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        matched.select(
            "review_id",
            "_customer",
            F.last("star_rating", ignorenulls=True).over(w).alias("_new_rating"),
            F.last("review_headline", ignorenulls=True).over(w).alias("_new_headline"),
        )
        .dropDuplicates(["review_id", "_customer"])
    )


def new_review_store(spark: SparkSession, reviews: DataFrame) -> VersionStore:
    """A versioned reviews table created from ``reviews``."""
    store = VersionStore(spark, fresh_path(spark, "reviews")).initialize()
    store.create(REVIEWS, reviews.select(*REVIEW_COLUMNS), {"format-version": "2"})
    return store


def apply_edits(store: VersionStore, edits: DataFrame) -> int:
    """Commit customers' edits of rating and headline as one ``overwrite`` snapshot."""
    changes = edits_in_order(edits).withColumnRenamed("_customer", "customer_id")
    return store.merge(
        REVIEWS,
        changes,
        ["review_id", "customer_id"],
        update={
            "star_rating": F.coalesce(F.col("s._new_rating"), F.col("t.star_rating")),
            "review_headline": F.coalesce(F.col("s._new_headline"), F.col("t.review_headline")),
        },
        insert=False,
    )


# Runnable jobs over a data folder -------------------------------------------------------


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_reviews")


def load_review_categories(
    spark: SparkSession, base_path: str, table: str, categories: Sequence[str] = BULK_CATEGORIES
) -> DataFrame:
    """Load the review files of the chosen category folders under ``base_path`` into a new table.

    Only those folders are listed and read; ``product_category`` comes back from the
    folder names. The table gets property format-version=2 and creation fails if it exists.
    """
    loaded = read_partitions(spark, base_path, "product_category", categories, schema=REVIEW_SCHEMA)
    create_table(loaded.select(*REVIEW_COLUMNS), table, {"format-version": "2"})
    return spark.table(table)


def scan_review_categories(spark: SparkSession, base_path: str, categories: Sequence[str]) -> DataFrame:
    """Rows of the chosen category folders under ``base_path``, category restored from the folder name."""
    return read_partitions(spark, base_path, "product_category", categories, schema=REVIEW_SCHEMA).select(*REVIEW_COLUMNS)


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a new reviews table with property format-version=2 and read it back."""
    ws = new_workspace(spark, "reviews")
    table = ws.table(REVIEWS)
    create_table(_reviews(spark, data_dir), table, {"format-version": "2"})
    return spark.table(table)


def table_ctas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the per-category aggregate as a table with the query's types."""
    ws = new_workspace(spark, "reports")
    view = f"reviews_{ws.database}"
    _reviews(spark, data_dir).createOrReplaceTempView(view)
    table = ws.table("category_counts")
    create_table_as(
        spark,
        table,
        f"SELECT count(*) AS comment_count, avg(star_rating) AS avg_star, product_category FROM {view} GROUP BY product_category",
    )
    return spark.table(table)


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged reviews by position into an empty reviews table through a session view."""
    ws = new_workspace(spark, "reviews")
    table = ws.table(REVIEWS)
    create_table(spark.createDataFrame([], REVIEW_SCHEMA), table)
    insert_by_position(spark, staged_reviews(read_table(spark, data_dir, "review_staging")), table)
    return spark.table(table)


def review_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged reviews (dates converted) to the versioned reviews table."""
    store = new_review_store(spark, _reviews(spark, data_dir))
    store.append(REVIEWS, staged_reviews(read_table(spark, data_dir, "review_staging")))
    return store.read(REVIEWS)


def review_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply customers' rating and headline edits to the versioned reviews table."""
    store = new_review_store(spark, _reviews(spark, data_dir))
    apply_edits(store, read_table(spark, data_dir, "review_edits"))
    return store.read(REVIEWS)


UPDATE_PRODUCT = "PQ7ZK2M4XA"


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SET star_rating = 5, review_headline = 'very good'`` on one product's 3-star reviews."""
    store = new_review_store(spark, _reviews(spark, data_dir))
    store.update(
        REVIEWS,
        (F.col("product_id") == F.lit(UPDATE_PRODUCT)) & (F.col("star_rating") == F.lit(3)),
        {"star_rating": F.lit(5), "review_headline": F.lit("very good")},
    )
    return store.read(REVIEWS)


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged reviews by review_id; fails without writing if a review_id is ambiguous."""
    store = new_review_store(spark, _reviews(spark, data_dir))
    source = staged_reviews(read_table(spark, data_dir, "review_staging")).dropDuplicates()
    store.merge(REVIEWS, source.select(*REVIEW_COLUMNS), ["review_id"])
    return store.read(REVIEWS)


def staging_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged rows whose date cannot be read; stage the others as a view."""
    staging = read_table(spark, data_dir, "review_staging")
    ws = new_workspace(spark, "staging")
    bad = unreadable_dates(staging)
    bad.write.format("parquet").saveAsTable(ws.table("quarantine"))
    readable = staging.where(parse_date(F.col("review_date")).isNotNull())
    staged_reviews(readable).createOrReplaceTempView(f"staged_{ws.database}")
    return spark.table(ws.table("quarantine"))


def parse_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged review's date text and its parsed date."""
    staging = read_table(spark, data_dir, "review_staging")
    return staging.select("review_id", F.col("review_date").alias("review_date_text"), parse_date(F.col("review_date")).alias("review_date"))


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reviews with review_date replaced in place by its parsed date."""
    return staged_reviews(read_table(spark, data_dir, "review_staging"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id, review_id, star_rating and review_headline renamed to headline."""
    return project(
        _reviews(spark, data_dir),
        ["customer_id", "review_id", "star_rating", "review_headline"],
        {"review_headline": "headline"},
    )


def filter_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verified-purchase reviews of the Camera category."""
    rows = where_equal(_reviews(spark, data_dir), {"product_category": "Camera", "verified_purchase": "Y"})
    return rows.select("customer_id", "review_id", "star_rating", "review_headline")


def group_count_avg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean rating per category."""
    return group_count_avg(_reviews(spark, data_dir), "product_category", "star_rating")


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-category count and mean, numbered by category then mean, ascending."""
    stats = group_count_avg(_reviews(spark, data_dir), "product_category", "star_rating")
    ranked = with_position(stats, [F.col("product_category").asc(), F.col("avg_star").asc()])
    return ranked.select("position", "comment_count", "avg_star", "product_category")


def category_distinct_reviewers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reviewers per category (HyperLogLog++, 1% relative error)."""
    return _reviews(spark, data_dir).groupBy("product_category").agg(
        F.approx_count_distinct("customer_id", rsd=0.01).alias("reviewers")
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review as one compact JSON object, null fields left out."""
    return _reviews(spark, data_dir).select("review_id", encode_row(REVIEW_COLUMNS).alias("value"))


def review_rating_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn ratings from review text, keep the model, and predict each staged review's rating."""
    model_path = fresh_path(spark, "rating-model")
    train_rating_model(_reviews(spark, data_dir), model_path)
    staged = read_table(spark, data_dir, "review_staging").dropDuplicates(["review_id"])
    return predict_ratings(load_rating_model(model_path), staged)


def topic_batch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every review as one keyless JSON message and read the topic back."""
    sink = TopicSource("parquet", fresh_path(spark, "topic"))
    encoded = _reviews(spark, data_dir).select(encode_row(REVIEW_COLUMNS).alias("value"))
    write_topic(encoded, sink, "reviews_export")
    published = spark.read.parquet(sink.path)
    return published.select("topic", "key", F.col("value").cast("string").alias("value"))



# Reference SQL (DuckDB, tables as views under their names) ------------------------------

ISO_DATE_SQL = (
    "CASE WHEN regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE) END"
)
REVIEW_COLUMNS_SQL = ", ".join(REVIEW_COLUMNS)
STAGED_COLUMNS_SQL = REVIEW_COLUMNS_SQL.replace("review_date,", f"{ISO_DATE_SQL} AS review_date,")

REVIEW_HEADLINES_SQL = "SELECT customer_id, review_id, star_rating, review_headline AS headline FROM product_reviews"

VERIFIED_CAMERA_REVIEWS_SQL = """
SELECT customer_id, review_id, star_rating, review_headline FROM product_reviews
WHERE product_category = 'Camera' AND verified_purchase = 'Y'
"""

CATEGORY_COUNT_AVG_SQL = """
SELECT count(*) AS comment_count, avg(star_rating) AS avg_star, product_category
FROM product_reviews GROUP BY product_category
"""

CATEGORY_STATS_NUMBERED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_category, avg_star) AS INTEGER) AS position,
       comment_count, avg_star, product_category
FROM (SELECT count(*) AS comment_count, avg(star_rating) AS avg_star, product_category
      FROM product_reviews GROUP BY product_category)
"""

PARSED_STAGING_DATES_SQL = f"""
SELECT review_id, review_date AS review_date_text, {ISO_DATE_SQL} AS review_date FROM review_staging
"""

STAGED_REVIEWS_SQL = f"SELECT {STAGED_COLUMNS_SQL} FROM review_staging"

UNREADABLE_STAGING_DATES_SQL = f"""
SELECT review_id, review_date AS review_date_text FROM review_staging WHERE ({ISO_DATE_SQL}) IS NULL
"""

ALL_REVIEWS_SQL = f"SELECT {REVIEW_COLUMNS_SQL} FROM product_reviews"

REVIEWS_WITH_STAGED_SQL = f"""
SELECT {REVIEW_COLUMNS_SQL} FROM product_reviews
UNION ALL
SELECT {STAGED_COLUMNS_SQL} FROM review_staging
"""

UPDATED_REVIEWS_SQL = f"""
SELECT {REVIEW_COLUMNS_SQL.replace(
    "star_rating,", f"CASE WHEN product_id = '{UPDATE_PRODUCT}' AND star_rating = 3 THEN 5 ELSE star_rating END AS star_rating,"
).replace(
    "review_headline,",
    f"CASE WHEN product_id = '{UPDATE_PRODUCT}' AND star_rating = 3 THEN 'very good' ELSE review_headline END AS review_headline,",
)}
FROM product_reviews
"""

UPSERTED_REVIEWS_SQL = f"""
WITH src AS (SELECT DISTINCT {STAGED_COLUMNS_SQL} FROM review_staging)
SELECT {", ".join(f"CASE WHEN s.review_id IS NULL THEN t.{c} ELSE s.{c} END AS {c}" for c in REVIEW_COLUMNS)}
FROM product_reviews t LEFT JOIN src s ON t.review_id = s.review_id
UNION ALL
SELECT {", ".join(f"s.{c}" for c in REVIEW_COLUMNS)} FROM src s
WHERE s.review_id IS NULL OR s.review_id NOT IN (SELECT review_id FROM product_reviews WHERE review_id IS NOT NULL)
"""

EDITED_REVIEWS_SQL = f"""
WITH req AS (
  SELECT DISTINCT request_id, customer_id, review_id, star_rating, review_headline, requested_at,
         TRY_CAST(customer_id AS BIGINT) AS cust
  FROM review_edits),
ordered AS (
  SELECT review_id, cust, star_rating, review_headline,
         row_number() OVER (PARTITION BY review_id, cust ORDER BY requested_at ASC NULLS FIRST, request_id) AS k
  FROM req),
eff AS (
  SELECT review_id, cust,
         arg_max(star_rating, k) FILTER (WHERE star_rating IS NOT NULL) AS new_rating,
         arg_max(review_headline, k) FILTER (WHERE review_headline IS NOT NULL) AS new_headline
  FROM ordered GROUP BY review_id, cust)
SELECT {", ".join(
    "coalesce(e.new_rating, t.star_rating) AS star_rating" if c == "star_rating"
    else "coalesce(e.new_headline, t.review_headline) AS review_headline" if c == "review_headline"
    else f"t.{c}"
    for c in REVIEW_COLUMNS
)}
FROM product_reviews t LEFT JOIN eff e ON t.review_id = e.review_id AND t.customer_id = e.cust
"""

DISTINCT_REVIEWERS_SQL = """
SELECT product_category, count(DISTINCT customer_id) AS reviewers FROM product_reviews GROUP BY product_category
"""
