"""Model features as inspectable tables: tokens, hashed term counts, IDF, labels.

The model pipeline uses the stock Spark ML stages (``StringIndexer``,
``Tokenizer``, ``HashingTF``, ``IDF``).  These operators run the same stages
and expose their output as long-form rows, so every bucket and weight the
model sees can be queried and checked; nothing here re-implements a stage.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.vectors import sparse_entries
from tidings.operators.common import attach_row

NUM_FEATURES = 4000


def tokenizer(text: str = "news", out: str = "words") -> Tokenizer:
    """Lower-case, split at every single white-space character (the model's tokeniser)."""
    return Tokenizer(inputCol=text, outputCol=out)


def hasher(tokens: str = "words", out: str = "raw_features", num_features: int = NUM_FEATURES) -> HashingTF:
    """Hashed term counts: MurmurHash3 x86-32 (seed 42) of UTF-8 bytes, modulo ``num_features``."""
    return HashingTF(inputCol=tokens, outputCol=out, numFeatures=num_features)


def distinct_texts(corpus: DataFrame, text: str = "news") -> DataFrame:
    """The distinct non-null texts, as column ``news``."""
    return corpus.where(F.col(text).isNotNull()).select(F.col(text).alias("news")).distinct()


def whitespace_tokens(texts: DataFrame) -> DataFrame:
    """One row per text and token position: (news, pos, token)."""
    words = tokenizer("news", "words").transform(texts)
    return words.select("news", F.posexplode("words").alias("pos", "token")) \
        .select("news", F.col("pos").cast("int").alias("pos"), "token")


def hashed_entries(texts: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Sparse hashed term counts of each text: (news, bucket, tf), non-zero buckets only."""
    raw = hasher("words", "raw_features", num_features).transform(tokenizer("news", "words").transform(texts))
    return (raw.select("news", F.explode(sparse_entries("raw_features")).alias("e"))
            .select("news", F.col("e.index").alias("bucket"), F.col("e.value").cast("long").alias("tf")))


def document_frequencies(documents: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Per bucket, the documents holding it and ``idf = ln((N + 1) / (df + 1))``; all buckets present.

    Each document's sparse vector lists a bucket once, so counting exploded
    entries per bucket is the document frequency.  At most ``num_features``
    groups exist, so the final aggregate and the bucket grid are tiny.
    """
    spark = documents.sparkSession
    raw = hasher("words", "raw_features", num_features).transform(tokenizer("news", "words").transform(documents))
    per_bucket = (raw.select(F.explode(sparse_entries("raw_features")).alias("e"))
                  .groupBy(F.col("e.index").alias("bucket")).agg(F.count(F.lit(1)).alias("doc_freq")))
    total = documents.agg(F.count(F.lit(1)).alias("n_docs"))
    grid = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    return (attach_row(grid, total)
            .join(F.broadcast(per_bucket), "bucket", "left")
            .select("bucket",
                    F.coalesce(F.col("doc_freq"), F.lit(0)).cast("long").alias("doc_freq"),
                    F.log((F.col("n_docs") + 1) / (F.coalesce(F.col("doc_freq"), F.lit(0)) + 1)).alias("idf")))


def weighted_entries(texts: DataFrame, idf: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """TF-IDF weights of each text: (news, bucket, tf, weight = tf * idf), not normalised.

    The IDF table has exactly ``num_features`` rows, so broadcasting it is
    bounded whatever the corpus size.
    """
    return (hashed_entries(texts, num_features)
            .join(F.broadcast(idf.select("bucket", "idf")), "bucket")
            .select("news", "bucket", "tf", (F.col("tf") * F.col("idf")).alias("weight")))


def bucket_collisions(corpus: DataFrame, text: str = "news", num_features: int = NUM_FEATURES) -> DataFrame:
    """Buckets shared by two or more distinct tokens, with their total occurrences.

    Token occurrences are counted first (partial aggregation collapses
    repeats), then each distinct token is hashed once.
    """
    tokens = (tokenizer(text, "words").transform(corpus.where(F.col(text).isNotNull()))
              .select(F.explode("words").alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))
    hashed = hasher("one", "h", num_features).transform(tokens.withColumn("one", F.array("token")))
    bucketed = hashed.select("token", "occurrences", sparse_entries("h")[0]["index"].alias("bucket"))
    return (bucketed.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("tokens"), F.sum("occurrences").cast("long").alias("occurrences"),
                 F.min("token").alias("first_token"))
            .where(F.col("tokens") >= 2))


def vocabulary_gap(headlines: DataFrame, corpus: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Per ``day``, how many tokens of its distinct ``news`` the texts of ``corpus`` don't have, and how many of these share a known token's bucket.

    Headlines shrink to (day, token) counts before anything is joined, and
    each distinct token is hashed once.  Repeated rows of either side change nothing.
    """
    def tokens(texts: DataFrame) -> DataFrame:
        return tokenizer("news", "words").transform(texts.where(F.col("news").isNotNull()))

    known = tokens(corpus.select("news")).select(F.explode("words").alias("token")).distinct().withColumn("known", F.lit(True))
    uses = (tokens(headlines.select("day", "news").distinct()).select("day", F.posexplode_outer("words").alias("pos", "token"))
            .groupBy("day", "token").agg(F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("headlines"), F.count("token").alias("uses")))
    new = uses.where(F.col("token").isNotNull()).select("token").distinct().join(known, "token", "full")
    hashed = hasher("one", "h", num_features).transform(new.withColumn("one", F.array("token")))
    buckets = hashed.select("token", "known", sparse_entries("h")[0]["index"].alias("bucket"))
    taken = buckets.where("known").select("bucket").distinct().withColumn("taken", F.lit(True))  # at most num_features rows
    unseen = buckets.where("known IS NULL").join(F.broadcast(taken), "bucket", "left").select("token", F.lit(True).alias("unseen"), "taken")
    return (uses.join(unseen, "token", "left").groupBy("day")
            .agg(F.sum("headlines").alias("headlines"), F.sum("uses").alias("tokens"),
                 F.sum(F.when(F.col("unseen"), F.col("uses")).otherwise(0)).alias("unseen"),
                 F.sum(F.when(F.col("taken"), F.col("uses")).otherwise(0)).alias("misread"))
            .withColumn("unseen_share", F.try_divide("unseen", "tokens")))


def label_index(corpus: DataFrame, label: str = "label") -> DataFrame:
    """Labels with their counts and class index: count descending, ties by label ascending.

    This is ``StringIndexer``'s frequency order.  The window runs over the
    aggregated labels only (one row per class).
    """
    counts = corpus.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    w = Window.orderBy(F.col("count").desc(), F.col(label).asc())
    return counts.select(F.col(label).alias("label"), "count",
                         (F.row_number().over(w) - 1).cast("double").alias("label_index"))
