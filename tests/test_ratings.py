"""The rating model: held-out accuracy on staged reviews and a prediction for every review."""

from __future__ import annotations

from pyspark.sql import functions as F

from tributary.plans import reviews


def test_predictions_beat_the_majority_rating(spark, sf001):
    staged = spark.read.parquet(f"{sf001}/review_staging.parquet").dropDuplicates(["review_id"])
    predicted = reviews.review_rating_classifier(spark, sf001)
    rows = predicted.collect()
    assert len(rows) == staged.count() and all(1 <= r.predicted_rating <= 5 for r in rows)
    scored = predicted.join(staged.select("review_id", "star_rating"), "review_id").where(F.col("star_rating").isNotNull())
    n = scored.count()
    hits = scored.where(F.col("predicted_rating") == F.col("star_rating")).count()
    majority = scored.groupBy("star_rating").count().agg(F.max("count")).first()[0]
    assert hits / n >= 0.8 and hits > majority


def test_reviews_without_text_still_get_a_rating(spark, sf001):
    from tributary.operators.ratings import predict_ratings, train_rating_model

    model = train_rating_model(spark.read.parquet(f"{sf001}/product_reviews.parquet"))
    # Made-up reviews with missing or empty text.
    empty = spark.createDataFrame([("a", None, None), ("b", "", ""), ("c", None, "Love it")], "review_id string, review_headline string, review_body string")
    assert {r.review_id for r in predict_ratings(model, empty).collect()} == {"a", "b", "c"}
