"""The review sentiment classifier: split, training, evaluation, storage and scoring.

Labels come from stars (4-5 positive, 1-2 negative), never from the model's
own stored predictions. The split is a hash of a seed and the review id, so
it does not depend on partitioning or on the order rows arrive in. The model
is a ``PipelineModel`` holding the text stages and the classifier together;
every training run writes it to a new versioned folder and records it in a
small registry table, and a stream adopts a new model when it is restarted.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.text import MODEL_BUCKETS, hashing_stage, term_stages
from revlens.operators.reviews import labelled

SPLIT_SEED = "1234"
TRAIN_PERCENT = 70


def split_bucket(review_id: Column | str, seed: str = SPLIT_SEED) -> Column:
    """First 8 hex digits of md5(seed || review_id) as an unsigned integer, mod 100."""
    rid = F.col(review_id) if isinstance(review_id, str) else review_id
    digest = F.md5(F.concat(F.lit(seed), rid))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def assign_split(df: DataFrame, seed: str = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> DataFrame:
    """Add ``split``: 'train' for a bucket below ``train_percent``, else 'test'."""
    return df.withColumn("split", F.when(split_bucket("review_id", seed) < train_percent, "train")
                         .otherwise("test"))


def training_rows(current: DataFrame) -> DataFrame:
    """Labelled current reviews with their split: review_id, business_id, text, label, split."""
    return assign_split(labelled(current).select("review_id", "business_id", "text", "label"))


class SingleLabelError(ValueError):
    """Raised when training data holds only one label."""


def require_both_labels(train: DataFrame) -> int:
    """Refuse to train on one class (MLlib would fit it and predict nonsense).

    Returns the number of training rows, counted in the same pass.
    """
    stats = train.agg(F.count("*").alias("rows"), F.countDistinct("label").alias("labels")).first()
    if stats["labels"] < 2:
        raise SingleLabelError(
            f"training rows hold {stats['labels']} distinct label(s); both 0.0 and 1.0 are needed")
    return int(stats["rows"])


def naive_bayes_pipeline(num_features: int = MODEL_BUCKETS, smoothing: float = 1.0) -> Pipeline:
    """Text stages, hashed counts and multinomial naive Bayes, as one pipeline."""
    nb = NaiveBayes(modelType="multinomial", smoothing=smoothing, featuresCol="features",
                    labelCol="label")
    return Pipeline(stages=term_stages() + [hashing_stage(num_features), nb])


def logistic_regression_pipeline(num_features: int = MODEL_BUCKETS) -> Pipeline:
    """The alternative classifier on the same features, fitted until it converges.

    Each iteration is a full pass over the training rows.
    """
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=10_000, regParam=0.001)
    return Pipeline(stages=term_stages() + [hashing_stage(num_features), lr])


def fit_counted(pipeline: Pipeline, train: DataFrame) -> tuple[PipelineModel, int]:
    """Fit after checking both labels are present; also return the training row count.

    The training rows are persisted for the duration, since the check and
    the estimator each pass over them.
    """
    cached = train.select("text", "label").persist()
    try:
        rows = require_both_labels(cached)
        return pipeline.fit(cached), rows
    finally:
        cached.unpersist()


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit after checking both labels are present."""
    return fit_counted(pipeline, train)[0]


def text_features(df: DataFrame, num_features: int = MODEL_BUCKETS) -> DataFrame:
    """``df`` with the ``features`` that the pipelines compute from its texts."""
    return PipelineModel(stages=term_stages() + [hashing_stage(num_features)]).transform(df)


def fit_classifier(pipeline: Pipeline, train: DataFrame) -> Model:
    """Fit only the last stage of a pipeline, on rows that have their ``features`` already."""
    require_both_labels(train)
    return pipeline.getStages()[-1].fit(train)


def predict(model: Model, df: DataFrame) -> DataFrame:
    """Add ``sentiment`` (the prediction) and ``probability`` of the positive class."""
    scored = model.transform(df)
    return (scored.withColumn("sentiment", F.col("prediction"))
            .withColumn("probability", vector_to_array("probability")[1])
            .drop("normalized", "tokens", "words", "bigrams", "terms", "features",
                  "rawPrediction", "prediction"))


def evaluation_frame(predicted_test: DataFrame) -> DataFrame:
    """One row: test_rows, accuracy, majority_rate over predicted test rows."""
    return predicted_test.agg(
        F.count("*").alias("test_rows"),
        F.avg((F.col("sentiment") == F.col("label")).cast("double")).alias("accuracy"),
        (F.greatest(F.sum("label"), F.count("*") - F.sum("label")) / F.count("*"))
        .alias("majority_rate"))


def confusion_matrix(predicted_test: DataFrame) -> DataFrame:
    """Test rows per (label, prediction) for both labels, zero counts included."""
    cells = [(lab, pred) for lab in (0.0, 1.0) for pred in (0.0, 1.0)]
    counts = predicted_test.agg(*[
        F.count(F.when((F.col("label") == lab) & (F.col("sentiment") == pred), 1)).alias(f"c{i}")
        for i, (lab, pred) in enumerate(cells)])
    rows = F.array(*[F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"),
                              F.col(f"c{i}").alias("reviews"))
                     for i, (lab, pred) in enumerate(cells)])
    return counts.select(F.inline(rows))


def naive_bayes_weights(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """(label, bucket, log_prior, log_weight) of a fitted naive Bayes pipeline.

    The fitted parameters are a (labels x buckets) matrix small enough to
    live on the driver, which is where MLlib keeps them.
    """
    nb = model.stages[-1]
    labels = [float(x) for x in range(nb.numClasses)]
    pi = nb.pi.toArray().tolist()
    theta = nb.theta.toArray().tolist()
    rows = [(labels[i], j, float(pi[i]), float(theta[i][j]))
            for i in range(len(labels)) for j in range(len(theta[i]))]
    schema = T.StructType([T.StructField("label", T.DoubleType()),
                           T.StructField("bucket", T.IntegerType()),
                           T.StructField("log_prior", T.DoubleType()),
                           T.StructField("log_weight", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


REGISTRY = "registry"


def save_model(model: PipelineModel, models_root: str, metrics: dict | None = None) -> str:
    """Write the model to a new versioned folder and record it in the registry."""
    spark = SparkSession.getActiveSession()
    stamp = _dt.datetime.now(_dt.timezone.utc)
    version = f"v{stamp.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"
    path = f"{models_root.rstrip('/')}/{version}"
    model.write().save(path)
    m = metrics or {}
    entry = spark.createDataFrame(
        [(version, path, stamp.replace(tzinfo=None), m.get("accuracy"), m.get("majority_rate"))],
        "version string, path string, created_at timestamp_ntz, accuracy double, majority_rate double")
    entry.write.mode("append").parquet(f"{models_root.rstrip('/')}/{REGISTRY}")
    return path


def latest_model_path(spark: SparkSession, models_root: str) -> str:
    """Folder of the most recently registered model."""
    reg = spark.read.parquet(f"{models_root.rstrip('/')}/{REGISTRY}")
    row = reg.orderBy(F.col("created_at").desc(), F.col("version").desc()).first()
    if row is None:
        raise FileNotFoundError(f"no model registered under {models_root}")
    return row["path"]


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def retrain(current: DataFrame, models_root: str | None = None,
            num_features: int = MODEL_BUCKETS) -> tuple[PipelineModel, dict, str | None]:
    """Train on the training split, evaluate on the test split, save whatever the result.

    Returns the model, the metrics (train_rows, test_rows, accuracy,
    majority_rate, num_features) and the folder it was saved to.
    """
    rows = training_rows(current)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model, train_rows = fit_counted(naive_bayes_pipeline(num_features), train)
    evaluated = evaluation_frame(predict(model, test)).first()
    metrics = {
        "train_rows": train_rows,
        "test_rows": int(evaluated["test_rows"]),
        "accuracy": evaluated["accuracy"],
        "majority_rate": evaluated["majority_rate"],
        "num_features": int(num_features),
    }
    path = save_model(model, models_root, metrics) if models_root else None
    return model, metrics, path


METRICS_SCHEMA = ("train_rows bigint, test_rows bigint, accuracy double, majority_rate double, "
                  "num_features int")
