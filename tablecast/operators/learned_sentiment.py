"""Language-agnostic sentiment scoring trained on rated texts, with no lexicon required."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame

from tablecast.functions import text as text_sql
from tablecast.functions.literals import quoted
from tablecast.session import cached


def fit_sentiment_model(
    rated_df: DataFrame,
    text_col: str,
    rating: Column,
    output_col: str = "sentiment",
    num_features: int = 2**16,
    ridge_penalty: float = 0.5,
    max_iter: int = 10,
) -> PipelineModel:
    """Fit a pipeline that scores ``text_col`` from -1 to 1, given a ``rating`` on the same scale.

    The model is a ridge regression on hashed unigrams and bigrams; bigrams capture negation.
    Feature hashing keeps the model size independent of the vocabulary. Null text gets a null
    score. If there is no training data, all other texts score 0.
    """
    words = text_sql.words_sql(f"coalesce({quoted(text_col)}, '')")
    bigrams = (
        "transform(_words, (_word, _at) -> concat_ws(' ', get(_words, _at - 1), _word))"
    )
    terms = f"flatten(transform(array({words}), _words -> concat(_words, {bigrams})))"
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {terms} AS _terms FROM __THIS__"),
        HashingTF(
            inputCol="_terms",
            outputCol="_present",
            numFeatures=num_features,
            binary=True,
        ),
        Normalizer(inputCol="_present", outputCol="_features"),
    ]
    labelled_df = rated_df.select(
        text_col, rating.cast("double").alias("_rating")
    ).dropna()
    features_df = (
        PipelineModel(feature_stages)
        .transform(labelled_df)
        .select("_features", "_rating")
    )
    with cached(features_df) as train_df:
        row_count = train_df.count()
        if row_count:
            regression = LinearRegression(
                featuresCol="_features",
                labelCol="_rating",
                predictionCol="_score",
                regParam=ridge_penalty / row_count,
                standardization=False,
                maxIter=max_iter,
            ).fit(train_df)
        else:
            regression = SQLTransformer(
                statement="SELECT *, 0D AS _score FROM __THIS__"
            )
    output_stage = SQLTransformer(statement=f"""
            SELECT * EXCEPT (_terms, _present, _features, _score),
                   if({quoted(text_col)} IS NULL, NULL, tanh(_score)) AS {quoted(output_col)}
            FROM __THIS__""")
    return PipelineModel([*feature_stages, regression, output_stage])
