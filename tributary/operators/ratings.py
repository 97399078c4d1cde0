"""Predict a review's star rating from its headline and body text with Spark ML.

Words (optionally also word pairs) of the headline and body are hashed into a sparse vector,
weighted by inverse document frequency, and a multinomial logistic regression learns
the rating. Training and scoring are distributed Spark ML jobs; the fitted pipeline
is saved so later runs score without retraining.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16


def review_text(df: DataFrame) -> DataFrame:
    """One text per review: headline and body joined; missing parts are empty."""
    text = F.concat_ws(" ", F.coalesce("review_headline", F.lit("")), F.coalesce("review_body", F.lit("")))
    return df.withColumn("_text", text)


def feature_stages(word_pairs: bool = False) -> list:
    """Text to IDF-weighted hashed term vectors."""
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True)
    tf = HashingTF(inputCol="_terms" if word_pairs else "_words", outputCol="_tf", numFeatures=NUM_FEATURES)
    idf = IDF(inputCol="_tf", outputCol="_features", minDocFreq=2)
    if word_pairs:
        pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
        joined = SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__")
        return [words, pairs, joined, tf, idf]
    return [words, tf, idf]


def rating_classifier(max_iter: int = 25, reg: float = 0.01) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="_features", labelCol="_label", predictionCol="_prediction", maxIter=max_iter, regParam=reg,
        elasticNetParam=0.0, family="multinomial",
    )


def train_rating_model(reviews: DataFrame, path: str | None = None, word_pairs: bool = False) -> PipelineModel:
    """Fit on reviews with a rating; save the model at ``path`` when given.

    The text stages are fitted first and the feature vectors cached, so the texts are
    tokenized once for the document frequencies and once for the vectors the
    regression iterates over, instead of once per pass.
    """
    labelled = review_text(reviews.where(F.col("star_rating").isNotNull())).select(
        "_text", F.col("star_rating").cast("double").alias("_label")
    )
    features = Pipeline(stages=feature_stages(word_pairs)).fit(labelled)
    vectors = features.transform(labelled).select("_features", "_label").persist()
    try:
        classifier = rating_classifier().fit(vectors)
    finally:
        vectors.unpersist()
    model = PipelineModel(stages=[*features.stages, classifier])
    if path:
        model.write().overwrite().save(path)
    return model


def predict_ratings(model: PipelineModel, reviews: DataFrame, key: str = "review_id") -> DataFrame:
    """``key`` and ``predicted_rating`` (1 to 5) for every row, empty text included."""
    scored = model.transform(review_text(reviews).select(key, "_text"))
    rating = F.least(F.greatest(F.col("_prediction").cast("int"), F.lit(1)), F.lit(5))
    return scored.select(key, rating.alias("predicted_rating"))


def load_rating_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
