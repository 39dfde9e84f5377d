"""Training and use of the sentiment network on sparse features.

A text fills about twenty of the 4,000 feature buckets.  Spark's own trainer
and scorer of ``MultilayerPerceptronClassifier`` spell out all buckets, which
makes a row some two hundred times as large.  The functions here read the
settings of that stage and give a fitted model of the same kind, but only
touch the buckets that a text has.

Each L-BFGS step broadcasts the weights; every task passes over its share of
the cached rows and returns one sum of gradients, of the size of the weights.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HISTORY = 10  # steps from which L-BFGS estimates the curvature
SETTLED_STEPS = 20
SCORED_TOGETHER = 128  # rows whose first layer fits a core's cache
Layers = list[tuple[np.ndarray, np.ndarray]]
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # labels, buckets per row, their places in the last array, values, distinct buckets


def layers_of(weights: np.ndarray, sizes: Sequence[int]) -> Layers:
    """Each layer's matrix (inputs x outputs) and offsets, as views of the flat weights in Spark's order."""
    layers, at = [], 0
    for inputs, outputs in zip(sizes, sizes[1:]):
        end = at + inputs * outputs
        layers.append((weights[at:end].reshape(inputs, outputs), weights[end:end + outputs]))
        at = end + outputs
    return layers


def row_ends(lists: pa.ListArray) -> np.ndarray:
    """Where each row's entries end among those of all rows, after a leading 0."""
    return np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])


def vector_entries(features: str) -> Column:
    """The ``buckets`` and ``values`` of a column of sparse feature vectors, as they are stored."""

    @F.arrow_udf("struct<buckets: array<int>, values: array<double>>")
    def entries(vectors: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([vectors.field("indices"), vectors.field("values")], ["buckets", "values"])

    return entries(features)


def sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function; overwrites ``x`` with the result."""
    np.negative(x, out=x)
    with np.errstate(over="ignore"):
        np.exp(x, out=x)
    x += 1
    return np.divide(1, x, out=x)


def softmax(x: np.ndarray) -> np.ndarray:
    grown = np.exp(x - x.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def add_gradient(layers: Layers, sums: Layers, labels: np.ndarray, lengths: np.ndarray, buckets: np.ndarray, values: np.ndarray) -> float:
    """Adds the gradient of a block of rows to ``sums`` and returns the rows' cross-entropy; ``lengths`` are the buckets per row.

    The block is spelled out over all inputs of the first layer, so that should only have the buckets in use.
    """
    rows = np.arange(len(labels))
    block = np.zeros((len(rows), len(layers[0][0])))
    block[np.repeat(rows, lengths), buckets] = values
    inputs = [block]
    for matrix, offsets in layers[:-1]:
        state = inputs[-1] @ matrix
        state += offsets
        inputs.append(sigmoid(state))
    error = softmax(inputs[-1] @ layers[-1][0] + layers[-1][1])
    loss = -np.log(np.maximum(error[rows, labels], np.finfo(float).tiny)).sum()
    error[rows, labels] -= 1
    for k in reversed(range(len(layers))):
        sums[k][1][:] += error.sum(axis=0)
        sums[k][0][:] += inputs[k].T @ error
        if k:
            error = error @ layers[k][0].T
            error *= inputs[k]
            error *= np.subtract(1, inputs[k], out=inputs[k])
    return float(loss)


def add_block(layers: Layers, sums: Layers, block: Block) -> float:
    """:func:`add_gradient` with the rows of the first layer that the block uses."""
    *entries, used = block
    (first, offsets), (first_sums, offset_sums) = layers[0], sums[0]
    part = np.zeros((len(used), first.shape[1]))
    loss = add_gradient([(first[used], offsets), *layers[1:]], [(part, offset_sums), *sums[1:]], *entries)
    first_sums[used] += part
    return loss


def minimise(evaluate: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, max_iter: int, tol: float) -> tuple[np.ndarray, list[float]]:
    """L-BFGS from ``start``: the best point and the loss at the start and after each step.

    A step must lower the loss and flatten its slope (the Wolfe conditions).
    The search ends when the loss has settled to within ``tol`` or no step lowers it.
    """
    point, (loss, gradient) = start, evaluate(start)
    losses, past = [loss], []
    while len(losses) <= max_iter and np.linalg.norm(gradient) > tol * abs(loss):
        way, shares = -gradient, []
        for step, change in reversed(past):
            shares.append(step @ way / (step @ change))
            way = way - shares[-1] * change
        if past:
            way = way * (past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]))
        for (step, change), share in zip(past, reversed(shares)):
            way = way + (share - change @ way / (step @ change)) * step
        slope, low, high = gradient @ way, 0.0, np.inf
        length = 1.0 if past else 1 / np.linalg.norm(way)
        for _ in range(30):
            new_loss, new_gradient = evaluate(point + length * way)
            if not new_loss <= loss + 1e-4 * length * slope:
                high = length
            elif new_gradient @ way < 0.9 * slope:
                low = length
            else:
                break
            length = (low + high) / 2 if high < np.inf else 4 * low
        else:
            break
        past = [*past, (length * way, new_gradient - gradient)][-HISTORY:]
        point, loss, gradient = point + length * way, new_loss, new_gradient
        losses.append(loss)
        if max(losses[-SETTLED_STEPS - 1:]) - loss <= tol * losses[0]:
            break
    return point, losses


def fit_network(classifier: MultilayerPerceptronClassifier, rows: DataFrame) -> MultilayerPerceptronClassificationModel:
    """The stage fitted on sparse feature vectors; ``losses`` of the result has the mean loss at the start and after each step.

    The same rows in the same partitions give the same weights: tasks read
    their rows in a fixed order and their sums are added in the order of tasks.
    """
    spark = rows.sparkSession
    sizes, block_size = list(classifier.getLayers()), classifier.getBlockSize()
    ordered = (rows.select(F.col(classifier.getLabelCol()).cast("int").alias("label"), vector_entries(classifier.getFeaturesCol()).alias("entries"))
               .select("label", "entries.*").sortWithinPartitions("label", "buckets", "values"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, (buckets, values), ends = batch.column(0).to_numpy(), (batch.column(k).flatten().to_numpy() for k in (1, 2)), row_ends(batch.column(1))
            for at in range(0, len(labels), block_size):
                bounds = ends[at:at + block_size + 1]
                held = slice(bounds[0], bounds[-1])
                used, places = np.unique(buckets[held], return_inverse=True)
                block = labels[at:at + block_size], np.diff(bounds), places.astype(np.int32), values[held], used
                yield pa.RecordBatch.from_pydict({"block": [pickle.dumps(block)]})

    # Every step reads the blocks again, so they are kept as the arrays that it needs.
    blocks = ordered.mapInArrow(pack, "block binary").rdd.map(lambda row: pickle.loads(row["block"])).persist(StorageLevel.MEMORY_AND_DISK)

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sent = spark.sparkContext.broadcast(weights)

        def sums(held: Iterator[Block]) -> Iterator[tuple[int, float, np.ndarray]]:
            total, loss, count = np.zeros(len(sent.value)), 0.0, 0
            layers, gradients = layers_of(sent.value, sizes), layers_of(total, sizes)
            for block in held:
                loss += add_block(layers, gradients, block)
                count += len(block[0])
            if count:
                yield count, loss, total

        count, loss, gradient = 0, 0.0, np.zeros(len(weights))
        for part_count, part_loss, part_gradient in blocks.mapPartitions(sums).collect():
            count, loss = count + part_count, loss + part_loss
            gradient += part_gradient
        sent.destroy()
        return loss / max(count, 1), gradient / max(count, 1)

    # Without steps, Spark's trainer returns the weights it starts from: those of the seed, or given ones.
    empty = spark.createDataFrame([(0.0, Vectors.sparse(sizes[0], {}))], [classifier.getLabelCol(), classifier.getFeaturesCol()])
    start = classifier.copy({classifier.maxIter: 0}).fit(empty).weights.toArray()
    try:
        weights, losses = minimise(evaluate, start, classifier.getMaxIter(), classifier.getTol())
    finally:
        blocks.unpersist()
    model = classifier.copy({classifier.initialWeights: Vectors.dense(weights), classifier.maxIter: 0}).fit(empty)
    model.clear(model.initialWeights)
    model.set(model.maxIter, classifier.getMaxIter())
    model.losses = losses
    return model


def class_probabilities(model: MultilayerPerceptronClassificationModel, features: str) -> Column:
    """The network's probability of each class, as an array, for a column of sparse feature vectors.

    A row's result doesn't depend on the rows around it, to the last bit.
    """
    sizes, weights = list(model.getLayers()), model.weights.toArray()

    @F.arrow_udf("array<double>")
    def probabilities(vectors: pa.Array) -> pa.Array:
        (first, offsets), *others = layers_of(weights, sizes)
        held = vectors.field("indices")
        buckets, values, ends = held.flatten().to_numpy(), vectors.field("values").flatten().to_numpy(), row_ends(held)
        out = np.empty((len(vectors), sizes[-1]))
        for at in range(0, len(vectors), SCORED_TOGETHER):
            bounds = ends[at:at + SCORED_TOGETHER + 1]
            starts, filled = bounds[:-1] - bounds[0], np.diff(bounds) > 0
            state = np.zeros((len(starts), first.shape[1]))
            if filled.any():
                parts = first[buckets[bounds[0]:bounds[-1]]]
                parts *= values[bounds[0]:bounds[-1], None]
                state[filled] = np.add.reduceat(parts, starts[filled])
            state += offsets
            for matrix, offsets_after in others:
                # One product per row: a product of whole blocks rounds by a row's place in them.
                state = (sigmoid(state)[:, None, :] @ matrix)[:, 0] + offsets_after
            out[at:at + SCORED_TOGETHER] = softmax(state)
        return pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * sizes[-1], out.ravel())

    return probabilities(features)
