"""Multinomial logistic regression that scales to millions of binary features.

Spark's built-in solver keeps about 25 copies of all weights on the driver heap, including those of unused
features, so it only suits low-dimensional models. For high-dimensional ones, tasks compute partial gradients of
the same loss and a shuffle sums them. The driver then holds only single-precision weights for the observed
features and a bounded L-BFGS history.
"""

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr, unwrap_udt

from civicroles.session import checkpoint

MAX_HEAP_WEIGHTS = 2**20
HISTORY_STEPS = 10
HISTORY_BYTES = 128 * 1024 * 1024
WEIGHTS_PER_SLICE = 2**16

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]
"""Maps weights to the loss value and its gradient."""


class TrainingSummary(NamedTuple):
    """Training statistics, named to match Spark ML's model summaries."""

    totalIterations: int


class SoftmaxModel(Transformer, MLReadable, MLWritable):
    """Adds ``probability`` and ``prediction`` columns. Scoring cost depends on a row's active features, not model size.

    ``weights`` has one row per class: the intercept, then a coefficient for each of ``features``, in ascending order.
    """

    def __init__(
        self,
        features: np.ndarray,
        weights: np.ndarray,
        summary: TrainingSummary | None = None,
    ):
        super().__init__()
        self.features = features
        self.weights = weights
        self.summary = summary

    def write(self) -> MLWriter:
        return _SoftmaxModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _SoftmaxModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        broadcast_model = dataset.sparkSession.sparkContext.broadcast(
            (_build_feature_column_map(self.features), self.weights)
        )
        forward = _make_forward_pass()

        @arrow_udf("array<double>")
        def predict_probabilities(features: pa.Array) -> pa.Array:
            log_probs = forward(features, *broadcast_model.value)[0]
            return pa.ListArray.from_arrays(
                np.arange(0, log_probs.size + 1, len(log_probs), np.int32),
                np.exp(log_probs.T).ravel(),
            )

        return dataset.withColumn(
            "probability", predict_probabilities(_active_feature_indices())
        ).withColumns(
            {
                "prediction": expr(
                    "double(array_position(probability, array_max(probability)) - 1)"
                ),
                "probability": array_to_vector(col("probability")),
            }
        )


class _SoftmaxModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        """Save the weights as one row per feature, storing the intercepts as feature -1."""
        super().saveImpl(path)
        spark, model = self.sparkSession, self.instance
        broadcast_model = spark.sparkContext.broadcast(
            (np.append(-1, model.features), model.weights)
        )

        def build_weight_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            features, weights = broadcast_model.value
            for batch in batches:
                indices = batch["id"].to_numpy()
                yield pa.record_batch(
                    {
                        "feature": features[indices],
                        "weights": weights[:, indices].T.tolist(),
                    }
                )

        table = spark.range(len(model.features) + 1).mapInArrow(
            build_weight_batches, "feature bigint, weights array<double>"
        )
        table.write.parquet(f"{path}/data")


class _SoftmaxModelReader(MLReader):
    def load(self, path: str) -> SoftmaxModel:
        table = (
            self.sparkSession.read.parquet(f"{path}/data").toArrow().sort_by("feature")
        )
        weights = pc.list_flatten(table["weights"]).to_numpy().reshape(len(table), -1)
        return SoftmaxModel(
            table["feature"].to_numpy()[1:], np.ascontiguousarray(weights.T)
        )


def fit(
    estimator: LogisticRegression,
    dataset: DataFrame,
    num_features: int,
    num_classes: int,
) -> SoftmaxModel:
    """Fit ``estimator`` to a dataset whose ``features`` are sparse binary vectors of length ``num_features``.

    Spark's own model is not used for scoring: when most features are unused, it scans all weights for every row.
    """
    if num_features * num_classes > MAX_HEAP_WEIGHTS:
        return _fit_high_dimensional(estimator, dataset, num_classes)
    model = estimator.fit(dataset)
    weights = model.coefficientMatrix.toArray()
    intercepts = np.nan_to_num(model.interceptVector.toArray())
    used_features = np.flatnonzero(weights.any(axis=0))
    return SoftmaxModel(
        used_features,
        np.column_stack([intercepts, weights[:, used_features]]),
        TrainingSummary(model.summary.totalIterations),
    )


def _fit_high_dimensional(
    estimator: LogisticRegression, dataset: DataFrame, num_classes: int
) -> SoftmaxModel:
    """Fit with L-BFGS. As in Spark, optimization and regularization use features with zero mean and unit variance."""
    label = col(estimator.getLabelCol()).cast("int").alias("label")
    dataset, reg_param = (
        checkpoint(dataset.select(label, _active_feature_indices().alias("features"))),
        estimator.getRegParam(),
    )
    class_counts = np.array(
        [count for _, count in sorted(dataset.groupBy("label").count().collect())]
    )
    feature_counts = (
        dataset.select(explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
        .sort_by("feature")
    )
    num_rows = int(class_counts.sum())
    features = feature_counts["feature"].to_numpy()
    means = feature_counts["count"].to_numpy() / num_rows
    stddevs = np.sqrt(means * (1 - means) * num_rows / max(num_rows - 1, 1))
    scales = np.append(1, 1 / np.where(stddevs > 0, stddevs, np.inf)).astype(np.float32)
    means = np.append(0, means).astype(np.float32)
    column_map = dataset.sparkSession.sparkContext.broadcast(
        _build_feature_column_map(features)
    )

    def unstandardize(params: np.ndarray) -> np.ndarray:
        weights = params * scales
        weights[:, 0] -= weights @ means
        return weights

    def compute_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = _compute_loss_and_gradient(
            dataset, column_map, unstandardize(params)
        )
        gradient -= gradient[:, :1] * means
        gradient *= scales / num_rows
        gradient[:, 1:] += reg_param * params[:, 1:]
        return (
            loss / num_rows + reg_param / 2 * np.square(params[:, 1:]).sum(dtype=float),
            gradient,
        )

    params = np.zeros((num_classes, len(scales)), np.float32)
    params[:, 0] = np.log(class_counts / num_rows)
    iterations = _minimize_lbfgs(
        compute_objective, params, estimator.getTol(), estimator.getMaxIter()
    )
    column_map.destroy()
    return SoftmaxModel(features, unstandardize(params), TrainingSummary(iterations))


def _compute_loss_and_gradient(
    dataset: DataFrame, column_map: Broadcast, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the total log loss and its gradient. Each gradient slice is summed separately on the executors."""
    sc = dataset.sparkSession.sparkContext
    forward = _make_forward_pass()
    slice_size = WEIGHTS_PER_SLICE
    broadcast_weights = sc.broadcast(weights)
    schema = "start bigint, loss double, gradient binary"

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        gradient = np.zeros(broadcast_weights.value.shape)
        for batch in batches:
            log_probs, row_indices, col_indices = forward(
                batch["features"], column_map.value, broadcast_weights.value
            )
            one_hot_labels = (
                np.arange(len(log_probs))[:, None] == batch["label"].to_numpy()
            )
            loss -= log_probs[one_hot_labels].sum()
            for class_gradient, residuals in zip(
                gradient, np.exp(log_probs) - one_hot_labels
            ):
                class_gradient[0] += residuals.sum()
                np.add.at(class_gradient, col_indices, residuals[row_indices])
        for start in range(0, gradient.size, slice_size):
            slice_bytes = (
                gradient.ravel()[start : start + slice_size]
                .astype(np.float32)
                .tobytes()
            )
            yield pa.record_batch(
                {"start": [start], "loss": [loss], "gradient": [slice_bytes]}
            )

    def sum_partials(partials: pa.Table) -> pa.Table:
        gradient_sum = sum(
            np.frombuffer(slice_bytes.as_buffer(), np.float32).astype(float)
            for slice_bytes in partials["gradient"]
        )
        loss = pc.sum(partials["loss"]).as_py()
        slice_bytes = gradient_sum.astype(np.float32).tobytes()
        return pa.table(
            {"start": partials["start"][:1], "loss": [loss], "gradient": [slice_bytes]}
        )

    partials = dataset.coalesce(sc.defaultParallelism).mapInArrow(
        compute_partials, schema
    )
    slices = sorted(
        partials.groupBy("start").applyInArrow(sum_partials, schema).collect()
    )
    broadcast_weights.destroy()
    gradient = np.concatenate(
        [np.frombuffer(row.gradient, np.float32) for row in slices]
    )
    return slices[0].loss, gradient.reshape(weights.shape)


def _minimize_lbfgs(
    loss_fn: LossFunction, params: np.ndarray, tolerance: float, max_iterations: int
) -> int:
    """Optimize ``params`` in place with L-BFGS and return the number of iterations.

    Stops once the relative loss improvement over the last five iterations is within ``tolerance``.
    """
    loss, gradient = loss_fn(params)
    history = deque(
        maxlen=max(1, min(HISTORY_STEPS, HISTORY_BYTES // (2 * params.nbytes)))
    )
    recent_losses = deque([np.inf], maxlen=5)
    for iteration in range(max_iterations):
        if (
            recent_losses[0] - loss <= tolerance * loss
            or np.linalg.norm(gradient) < 1e-6
        ):
            return iteration
        recent_losses.append(loss)
        step = _lbfgs_direction(gradient, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * float(
            np.vdot(gradient, step)
        ):
            step /= 2
            if -np.vdot(gradient, step) < loss * np.finfo(np.float32).eps:
                return iteration
        params += step
        gradient_delta = trial[1] - gradient
        if (curvature := np.vdot(step, gradient_delta)) > 0:
            history.append((step, gradient_delta, curvature))
        loss, gradient = trial
    return max_iterations


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS search direction using the two-loop recursion (Nocedal, 1980)."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(np.vdot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= curvature / np.vdot(gradient_delta, gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += (
            alphas.pop() - np.vdot(gradient_delta, direction) / curvature
        ) * step
    return direction


def _active_feature_indices() -> Column:
    return unwrap_udt("features")["indices"]


def _build_feature_column_map(features: np.ndarray) -> np.ndarray:
    """Map each feature index to its weight column, or 0 if it has none. The last entry covers all higher indices."""
    column_map = np.zeros(features.max(initial=0) + 2, np.int32)
    column_map[features] = np.arange(1, len(features) + 1)
    return column_map


def _make_forward_pass() -> Callable:
    """Return the forward pass as a closure. It is serialized by value, so executors do not need this package."""

    def forward(
        features: pa.Array, column_map: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return log probabilities of shape (classes, rows), and the row and column indices of features with weights."""
        col_indices = column_map.take(
            features.flatten().to_numpy(), mode="clip"
        ).astype(np.intp)
        row_indices, col_indices = (
            features.value_parent_indices().to_numpy()[col_indices > 0],
            col_indices[col_indices > 0],
        )
        margins = np.stack(
            [
                np.bincount(row_indices, coefs[col_indices], len(features))
                + float(coefs[0])
                for coefs in weights
            ]
        )
        margins -= margins.max(axis=0)
        return margins - np.log(np.exp(margins).sum(axis=0)), row_indices, col_indices

    return forward
