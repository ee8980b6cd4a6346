"""A ridge model over the structured features and the TF-IDF weights of the description."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.models.ensemble import repartition_deterministically
from payscope.operators.text import terms
from payscope.operators.training_set import TrainingSet
from payscope.runtime import collect_bounded, stage

HASH_BUCKETS = 2**18
ALPHA = 1.0


def predict_with_text(
    data: TrainingSet, n_buckets: int = HASH_BUCKETS, alpha: float = ALPHA
) -> DataFrame:
    """Fit on the training split only and add `pred_log` to all rows. Requires `description`.

    All terms are used, however rare. Feature hashing avoids storing or pruning a term vocabulary.
    """
    n_train, target_stddev = data.train.agg(
        F.count("*"), F.stddev_pop("log_salary")
    ).first()
    if not n_train:
        raise ValueError("There are no training rows")
    hashed_terms = F.transform(
        terms(), lambda term: F.pmod(F.hash(term), F.lit(n_buckets)).cast("string")
    )
    inputs = stage(data.rows.withColumn("buckets", hashed_terms).drop("description"))
    inputs = inputs.withColumn("structured", array_to_vector(data.space.vector()))
    is_training = F.col("split") == "train"
    term_counts = (
        _build_bucket_vectorizer(inputs.filter(is_training), n_buckets)
        .transform(inputs)
        .drop("buckets")
    )
    tfidf_stages = [
        IDF(inputCol="counts", outputCol="raw", minDocFreq=1),
        Normalizer(inputCol="raw", outputCol="text"),
    ]
    tfidf_df = (
        Pipeline(stages=tfidf_stages)
        .fit(term_counts.filter(is_training))
        .transform(term_counts)
    )
    assembler = VectorAssembler(inputCols=["structured", "text"], outputCol="features")
    features_df = assembler.transform(tfidf_df).drop(
        "structured", "counts", "raw", "text"
    )
    # Clear the assembler's per-bucket metadata, which would be serialized with every task.
    features_df = features_df.withMetadata("features", {})
    # Spark ML averages the loss and rescales the target. Scale `regParam` so that `alpha` has the
    # same meaning as in the other ridge models.
    regressor = LinearRegression(
        labelCol="log_salary",
        predictionCol="pred_log",
        regParam=alpha * round(target_stddev, 6) / n_train,
        standardization=False,
        solver="l-bfgs",
        maxIter=300,
        tol=1e-8,
    )
    partition_key = F.xxhash64("features", "log_salary").alias("ticket")
    training = features_df.filter(is_training).select(
        partition_key, "features", "log_salary"
    )
    return (
        regressor.fit(repartition_deterministically(training, n_train, "ticket"))
        .transform(features_df)
        .drop("features")
    )


def _build_bucket_vectorizer(
    training: DataFrame, n_buckets: int
) -> CountVectorizerModel:
    """Build a count vectorizer over the hash buckets that occur in the training rows.

    Unused buckets would always get zero weight but still add cost to every solver iteration.
    """
    used_buckets = training.select(F.explode("buckets").alias("bucket")).distinct()
    vocabulary = sorted(
        row.bucket for row in collect_bounded(used_buckets, n_buckets, "hash buckets")
    )
    return CountVectorizerModel.from_vocabulary(
        vocabulary or ["none"], "buckets", "counts"
    )
