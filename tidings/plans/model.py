"""The sentiment model: train, save, reload, score and evaluate.

The pipeline is five stock Spark ML stages, so models save and load with no
custom code; :mod:`tidings.plans.network` trains and applies the last one on
sparse features:

1. ``StringIndexer``   label -> indexed_label, most frequent label first
2. ``Tokenizer``       lower-case, split at each white-space character
3. ``HashingTF``       term counts in 4,000 hashed buckets
4. ``IDF``             ``ln((N + 1) / (df + 1))`` learned on the training rows
5. ``MultilayerPerceptronClassifier``  layers 4000-128-64-k, sigmoid hidden
   units, softmax output, L-BFGS (at most 50 iterations, tolerance 1e-6,
   block size 128, seed 1984)

Training data is the complete corpus rows split by a seeded hash of the text,
so every copy of a sentence is on one side.  Fitting is distributed: each
L-BFGS step broadcasts the weights and adds up one gradient per task.
"""

from __future__ import annotations

import hashlib
import threading
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import IDF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import evaluation as ev
from tidings.operators.archive import utc_day, with_file_path
from tidings.operators.predictions import with_share
from tidings.operators.features import NUM_FEATURES, hasher, tokenizer
from tidings.operators.split import share_split
from tidings.plans.model_store import ModelStore
from tidings.plans.network import class_probabilities, fit_network
from tidings.session import checkpointed, local_path, run_folder, work_folder
from tidings.sources.tables import HEADLINE_ARCHIVE, read_table, table_path


@dataclass(frozen=True)
class ModelSettings:
    """Feature width, network shape and solver settings of the classifier."""

    num_features: int = NUM_FEATURES
    hidden: tuple[int, ...] = (128, 64)
    max_iter: int = 50
    tol: float = 1e-6
    block_size: int = 128
    seed: int = 1984
    test_fraction: float = 0.3
    split_seed: int = 1984


DEFAULT_SETTINGS = ModelSettings()

# One training run at a time per application: jobs on several threads share it.
_TRAINING_LOCK = threading.Lock()


def sentiment_pipeline(num_classes: int, settings: ModelSettings = DEFAULT_SETTINGS) -> Pipeline:
    """The unfitted five-stage pipeline for ``num_classes`` classes."""
    layers = [settings.num_features, *settings.hidden, num_classes]
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="indexed_label", stringOrderType="frequencyDesc",
                      handleInvalid="keep"),
        tokenizer("news", "words"),
        hasher("words", "raw_features", settings.num_features),
        IDF(inputCol="raw_features", outputCol="features", minDocFreq=0),
        MultilayerPerceptronClassifier(featuresCol="features", labelCol="indexed_label", layers=layers,
                                       maxIter=settings.max_iter, tol=settings.tol,
                                       blockSize=settings.block_size, seed=settings.seed),
    ])


ROWS_PER_TASK = 200_000
ROWS_PER_GRADIENT = 5_000


def complete_rows(corpus: DataFrame) -> DataFrame:
    """Corpus rows with both label and text."""
    return corpus.where(F.col("label").isNotNull() & F.col("news").isNotNull()).select("label", "news")


def split_corpus(corpus: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> tuple[DataFrame, DataFrame]:
    """Train and test rows of the complete corpus, split by text at the test share of its distinct texts."""
    return share_split(complete_rows(corpus), settings.test_fraction, settings.split_seed)


def class_count(train: DataFrame) -> int:
    """Number of distinct labels in the training rows (a one-row aggregate)."""
    return int(train.agg(F.countDistinct("label")).first()[0])


def spread_rows(rows: DataFrame) -> DataFrame:
    """Rows dealt evenly to every core, and to more tasks the more rows there are.

    They are computed once and stored, since counting them would otherwise repeat all that leads to them.
    """
    rows = checkpointed(rows)
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK, 1)
    return rows.repartition(tasks)


def fit(train: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS) -> tuple[Pipeline, PipelineModel]:
    """Fits the pipeline on ``train``; returns the unfitted pipeline and the model.

    """
    pipeline = sentiment_pipeline(class_count(train), settings)
    return pipeline, fit_pipeline(pipeline, train)


def fit_pipeline(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fits a pipeline that ends in the network.

    L-BFGS passes over the training rows some fifty times, so they are first
    spread evenly over the cluster's cores (Spark's round-robin repartition
    sorts locally first, so the layout is reproducible).  Each task returns a
    gradient as large as the network, so few rows go to few tasks.
    """
    *preparation, classifier = pipeline.getStages()
    cores = train.sparkSession.sparkContext.defaultParallelism
    spread = train.repartition(min(cores, 1 + train.count() // ROWS_PER_GRADIENT))
    prepared = Pipeline(stages=preparation).fit(spread)
    return PipelineModel([*prepared.stages, fit_network(classifier, prepared.transform(spread))])


def labels_of(model: PipelineModel) -> list[str]:
    """Class names in index order, from the fitted label indexer."""
    return list(model.stages[0].labels)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds ``probability`` (array, one entry per class), ``prediction`` and ``sentiment``.

    Rows need a ``news`` column without nulls; a ``label`` column is indexed
    when present and ignored otherwise.  Feature vectors are dropped.
    """
    if not rows.isStreaming:
        # The forward pass is CPU-heavy while its input is small in bytes, so
        # AQE would coalesce it into a few tasks; spread it over every core.
        rows = spread_rows(rows)
    *preparation, network = model.stages
    out = PipelineModel(preparation).transform(rows).withColumn("probability", class_probabilities(network, "features"))
    likeliest = F.array_position("probability", F.array_max("probability")) - 1
    named = IndexToString(inputCol="prediction", outputCol="sentiment", labels=labels_of(model)).transform(
        out.withColumn("prediction", likeliest.cast("double")))
    return named.drop("words", "raw_features", "features")


def model_key(folder: str, settings: ModelSettings) -> str:
    """Storage key of the model trained on ``folder`` with ``settings``."""
    raw = repr((local_path(folder).rstrip("/"), sorted(asdict(settings).items())))
    return hashlib.sha1(raw.encode()).hexdigest()[:16]


def model_store(spark: SparkSession, folder: str, settings: ModelSettings = DEFAULT_SETTINGS, kind: str = "trained") -> ModelStore:
    """The published models of one kind that are learned from ``folder`` with ``settings``."""
    return ModelStore(spark, work_folder(spark, "models", model_key(folder, settings), kind))


def save(pipeline: Pipeline, model: PipelineModel, paths: dict[str, str]) -> None:
    """Saves the unfitted pipeline and the fitted model, overwriting earlier copies."""
    pipeline.write().overwrite().save(paths["pipeline"])
    model.write().overwrite().save(paths["model"])


def train_and_save(spark: SparkSession, folder: str, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Trains on the train split, stores pipeline, model and hold-out accuracy, and then puts them into use.

    Returns the scored test rows: news, label, indexed_label, prediction, sentiment.
    """
    store = model_store(spark, folder, settings)
    place = store.new_folder()
    train, test = split_corpus(read_table(spark, folder, "labelled_news"), settings)
    pipeline, model = fit(train, settings)
    save(pipeline, model, {"pipeline": f"{place}/pipeline", "model": f"{place}/model"})
    scored = score(model, test)
    ev.accuracy(scored, "indexed_label", "prediction").write.parquet(f"{place}/report")
    store.release(place)
    return scored.select("news", "label", "indexed_label", "prediction", "sentiment")


def saved_model(spark: SparkSession, folder: str, settings: ModelSettings = DEFAULT_SETTINGS) -> PipelineModel:
    """The fitted model in use for ``folder``, trained and saved first when absent.

    Jobs submitted from several threads of one application share one
    training run instead of each starting their own.
    """
    store = model_store(spark, folder, settings)
    with _TRAINING_LOCK:
        if store.version is None:
            train_and_save(spark, folder, settings)
    return store.load()


def train_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Trains, saves and reports the classifier; returns the scored hold-out rows."""
    with _TRAINING_LOCK:
        return train_and_save(spark, folder)


def score_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Class probabilities and predictions of the saved model on the test split."""
    model = saved_model(spark, folder)
    _, test = split_corpus(read_table(spark, folder, "labelled_news"))
    return score(model, test).select("news", "label", "indexed_label", "probability", "prediction")


def evaluate_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Reloads the saved model, re-scores the test split, reports accuracy and confusion cells."""
    model = saved_model(spark, folder)
    _, test = split_corpus(read_table(spark, folder, "labelled_news"))
    scored = score(model, test)
    counts = ev.settled_counts(scored, "indexed_label", "prediction")
    null_d = F.lit(None).cast("double")
    acc = ev.accuracy_from_counts(counts).select(F.lit("accuracy").alias("metric"), null_d.alias("class"),
                                                 null_d.alias("predicted"), F.col("accuracy").alias("value"))
    cells = ev.confusion_cells(counts).select(F.lit("confusion").alias("metric"), F.col("label").alias("class"),
                                              F.col("prediction").alias("predicted"),
                                              F.col("count").cast("double").alias("value"))
    return acc.unionByName(cells)


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Saves pipeline and model twice with overwrite, reloads both and compares predictions.

    ``prediction_before`` comes from the in-memory model, ``prediction_after``
    from the reloaded one and ``refit_prediction`` from the reloaded pipeline
    fitted again on the same training rows.
    """
    train, test = split_corpus(read_table(spark, folder, "labelled_news"))
    pipeline, model = fit(train)
    base = run_folder(spark, "model_round_trip")
    paths = {"pipeline": f"{base}/pipeline", "model": f"{base}/model"}
    save(pipeline, model, paths)
    save(pipeline, model, paths)
    reloaded_pipeline = Pipeline.load(paths["pipeline"])
    reloaded_model = PipelineModel.load(paths["model"])
    refit = fit_pipeline(reloaded_pipeline, train)
    texts = test.select("news").distinct()
    before = score(model, texts).select("news", F.col("prediction").alias("prediction_before"))
    after = score(reloaded_model, texts).select("news", F.col("prediction").alias("prediction_after"))
    again = score(refit, texts).select("news", F.col("prediction").alias("refit_prediction"))
    per_text = before.join(after, "news").join(again, "news")
    return test.select("news").join(per_text, "news")


def fit_complete_rows(spark: SparkSession, folder: str,
                      settings: ModelSettings = DEFAULT_SETTINGS) -> tuple[DataFrame, PipelineModel]:
    """The complete corpus rows and the pipeline fitted on all of them."""
    rows = complete_rows(read_table(spark, folder, "labelled_news"))
    _, fitted = fit(rows, settings)
    return rows, fitted


def loss_history(fitted: PipelineModel, spark: SparkSession) -> DataFrame:
    """(iteration, loss) of the network's L-BFGS run; iteration 0 is the starting point."""
    return spark.createDataFrame(list(enumerate(fitted.stages[-1].losses)), "iteration int, loss double")


def mlp_train(spark: SparkSession, folder: str, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fits the network on all complete corpus rows and returns the loss per L-BFGS iteration."""
    _, fitted = fit_complete_rows(spark, folder, settings)
    return loss_history(fitted, spark)


def archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows with text, tagged with their source file."""
    raw = spark.read.schema(HEADLINE_ARCHIVE).parquet(table_path(folder, "headline_archive"))
    return with_file_path(raw).where(F.col("news").isNotNull()).select("timestamp", "news", "file_path")


def archive_share(per_headline: DataFrame) -> DataFrame:
    """Archive rows and their percentage per predicted class, from scored headlines with their number of ``rows``."""
    return with_share(per_headline.groupBy("prediction").agg(F.sum("rows").alias("count")))


def score_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Classifies every archived headline with the saved model; writes counts and shares per class.

    A headline recurs over many polls, and a forward pass through the
    network costs far more than moving a row, so each distinct headline is
    scored once (partial aggregation collapses repeats before the shuffle)
    and the predictions are joined back to the rows.  The join is broadcast
    when the scored side is small and otherwise a sort-merge join whose hot
    key (the pinned story) AQE splits across tasks.
    """
    model = saved_model(spark, folder)
    rows = archive_rows(spark, folder)
    texts = rows.groupBy("news").agg(F.count(F.lit(1)).alias("rows"))
    # Checkpointing the scored headlines keeps the optimizer from moving the
    # forward pass above the join (it depends only on the join key), so each
    # distinct headline is scored exactly once for both outputs below.
    per_headline = checkpointed(score(model, texts).select("news", "rows", "prediction", "sentiment"))
    archive_share(per_headline).write.parquet(f"{run_folder(spark, 'score_archive')}/prediction_share")
    return rows.join(per_headline, "news").select("timestamp", "news", "file_path", "prediction", "sentiment")


def unique_headline_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted sentiment counted per distinct headline and per polled row.

    Rows are first collapsed to one per distinct headline with its row count
    (partial aggregation absorbs the pinned story), so each headline is scored
    once however often it was polled.
    """
    model = saved_model(spark, folder)
    per_headline = (read_table(spark, folder, "headline_archive").where(F.col("news").isNotNull())
                    .groupBy("news").agg(F.count(F.lit(1)).alias("rows")))
    scored = score(model, per_headline)
    return (scored.groupBy("sentiment")
            .agg(F.count(F.lit(1)).alias("headlines"), F.sum("rows").cast("long").alias("polled_rows")))


def headline_sentiment_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC poll day and predicted sentiment: distinct headlines and polled rows.

    Rows collapse to (day, headline) first, each distinct headline is scored
    once, and the day totals are summed from the collapsed rows.
    """
    model = saved_model(spark, folder)
    archive = read_table(spark, folder, "headline_archive").where(F.col("news").isNotNull())
    per_day = archive.groupBy(utc_day("timestamp").alias("day"), "news").agg(F.count(F.lit(1)).alias("rows"))
    scored = checkpointed(score(model, archive.select("news").distinct()).select("news", "sentiment"))
    return (per_day.join(scored, "news").groupBy("day", "sentiment")
            .agg(F.count(F.lit(1)).alias("headlines"), F.sum("rows").cast("long").alias("polled_rows")))
