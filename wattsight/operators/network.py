"""Dense feed-forward networks scored inside Spark tasks.

A network is a list of dense layers held as NumPy arrays. It is stored as a
table of ``(layer, unit, in_unit, weight)`` rows, with ``in_unit = -1`` for a
bias, so the weights of a trained model and of a deployed one are read and
written the same way. Scoring runs as a pandas UDF: each Arrow batch becomes a
matrix and goes through the layers in NumPy; the weights travel with the
function (they are small and their size is checked when loaded).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.functions.faults import argmax_class
from wattsight.operators.scaling import MinMaxModel
from wattsight.operators.sparse import SparseRows

# Largest weight table accepted for scoring with the weights inside the task closure.
MAX_WEIGHTS = 5_000_000

def network_math(widths: list[int], kinds: list[str], drops: list[float], loss_kind: str):
    """Forward pass, backward pass and summed metrics of a dense network, as NumPy closures.

    The closures use only NumPy and math, so they travel to executors by value.
    ``backward`` returns the gradient of the mean loss over the batch.
    """

    def erf(x):
        a = np.abs(x)
        t = 1.0 / (1.0 + 0.3275911 * a)
        poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
        return np.sign(x) * (1.0 - poly * np.exp(-a * a))

    def act(z, kind):
        if kind == "relu":
            return np.maximum(z, 0.0)
        if kind == "gelu":
            return 0.5 * z * (1.0 + erf(z * 0.7071067811865476))
        if kind == "softmax":
            e = np.exp(z - z.max(axis=1, keepdims=True))
            return e / e.sum(axis=1, keepdims=True)
        return z

    def act_grad(z, kind):
        if kind == "relu":
            return (z > 0).astype(np.float64)
        if kind == "gelu":
            return 0.5 * (1.0 + erf(z * 0.7071067811865476)) + z * np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
        return np.ones_like(z)

    def forward(params, x, rng=None):
        h = x
        cache = []
        for li in range(len(widths)):
            w, b = params[2 * li], params[2 * li + 1]
            z = h @ w + b
            a = act(z, kinds[li])
            mask = None
            if rng is not None and drops[li] > 0:
                keep = 1.0 - drops[li]
                mask = (rng.random(a.shape) < keep) / keep
                a = a * mask
            cache.append((h, z, mask))
            h = a
        return h, cache

    def metrics(out, y):
        if loss_kind == "mse":
            err = out[:, 0] - y[:, 0]
            return float((err * err).sum()), float(np.abs(err).sum())
        p = np.clip(out, 1e-7, 1 - 1e-7)
        ce = float(-(y * np.log(p)).sum())
        acc = float((out.argmax(axis=1) == y.argmax(axis=1)).sum())
        return ce, acc

    def backward(params, cache, out, y):
        n = len(y)
        if loss_kind == "mse":
            delta = 2.0 * (out - y) / n
        else:
            delta = (out - y) / n
        grads = [None] * len(params)
        for li in reversed(range(len(widths))):
            h, z, mask = cache[li]
            if li < len(widths) - 1 or loss_kind == "mse":
                if mask is not None:
                    delta = delta * mask
                if not (li == len(widths) - 1 and kinds[li] == "softmax"):
                    delta = delta * act_grad(z, kinds[li])
            grads[2 * li] = h.T @ delta
            grads[2 * li + 1] = delta.sum(axis=0)
            if li > 0:
                delta = delta @ params[2 * li].T
        return grads

    return forward, backward, metrics



@dataclass
class DenseNetwork:
    """Weights ``(in, out)`` and biases ``(out,)`` per layer, with each layer's activation."""

    weights: list[np.ndarray]
    biases: list[np.ndarray]
    activations: list[str] = field(default_factory=list)

    def params(self) -> list[np.ndarray]:
        out = []
        for w, b in zip(self.weights, self.biases):
            out += [np.asarray(w), np.asarray(b)]
        return out

    def forward(self, x: np.ndarray) -> np.ndarray:
        forward, _, _ = network_math([w.shape[1] for w in self.weights], list(self.activations), [0.0] * len(self.weights), "mse")
        return forward(self.params(), x)[0]

    def rows(self) -> list[tuple[int, int, int, float]]:
        """The network as ``(layer, unit, in_unit, weight)`` rows, layers from 1."""
        out = []
        for li, (w, b) in enumerate(zip(self.weights, self.biases), start=1):
            for u in range(w.shape[1]):
                out.append((li, u, -1, float(b[u])))
                out.extend((li, u, i, float(w[i, u])) for i in range(w.shape[0]))
        return out

    @staticmethod
    def from_table(df: DataFrame, activations: list[str]) -> "DenseNetwork":
        """Build from a weight table; repeated copies of a (layer, unit, in_unit) row count once."""
        n = df.count()
        if n > MAX_WEIGHTS:
            raise ValueError(f"weight table has {n} rows, more than {MAX_WEIGHTS}")
        pdf = df.select("layer", "unit", "in_unit", "weight").dropDuplicates(["layer", "unit", "in_unit"]).toPandas()
        weights, biases = [], []
        for layer in sorted(pdf["layer"].unique()):
            part = pdf[pdf["layer"] == layer]
            n_out = int(part["unit"].max()) + 1
            n_in = int(part["in_unit"].max()) + 1
            w = np.zeros((n_in, n_out))
            b = np.zeros(n_out)
            bias = part[part["in_unit"] < 0]
            b[bias["unit"].to_numpy()] = bias["weight"].to_numpy()
            dense = part[part["in_unit"] >= 0]
            w[dense["in_unit"].to_numpy(), dense["unit"].to_numpy()] = dense["weight"].to_numpy()
            weights.append(w)
            biases.append(b)
        if len(activations) != len(weights):
            raise ValueError(f"{len(weights)} layers but {len(activations)} activations")
        return DenseNetwork(weights, biases, list(activations))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.rows(), "layer int, unit int, in_unit int, weight double").coalesce(1).write.parquet(path)

    def output_udf(self, vector_input: bool = False):
        """A pandas UDF from a struct of inputs (or one column of sparse vectors) to the output vector.

        The closure holds only NumPy arrays and plain functions, so executors
        need nothing but NumPy and pandas to run it.
        """
        params = self.params()
        math_forward, _, _ = network_math(
            [w.shape[1] for w in self.weights], list(self.activations), [0.0] * len(self.weights), "mse"
        )

        def forward(x):
            return math_forward(params, x)[0]

        @F.pandas_udf("array<double>")
        def outputs(x: pd.DataFrame) -> pd.Series:
            return pd.Series(list(forward(x.to_numpy(dtype=np.float64))))

        @F.pandas_udf("array<double>")
        def vector_outputs(x: pd.DataFrame) -> pd.Series:
            rows = SparseRows.of(pa.table({name: pa.array(x[name]) for name in ("indices", "values")}))
            return pd.Series(list(forward(rows.dense(len(params[0])))))

        return vector_outputs if vector_input else outputs


# Activations of the deployed fault classifier: ReLU after layers 1-3, softmax after layer 4.
FAULT_ACTIVATIONS = ["relu", "relu", "relu", "softmax"]


@dataclass
class FaultClassifier:
    """Min-max scaler and dense network travelling together, as one scoring model."""

    scaler: MinMaxModel
    network: DenseNetwork

    def probabilities(self, inputs: dict[str, Column]) -> Column:
        """Class probabilities of the scaled inputs, given per feature name."""
        scaled = [self.scaler.scaled(name, inputs[name]).alias(f"x{i}") for i, name in enumerate(self.scaler.columns)]
        return self.network.output_udf()(F.struct(*scaled))

    def score(self, df: DataFrame, inputs: dict[str, Column] | None = None) -> DataFrame:
        """Add ``probabilities`` and ``fault_type`` (first maximum wins)."""
        inputs = inputs or {c: F.col(c) for c in self.scaler.columns}
        return df.withColumn("probabilities", self.probabilities(inputs)).withColumn(
            "fault_type", argmax_class("probabilities")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.scaler.save(spark, f"{path}/scaler")
        self.network.save(spark, f"{path}/network")

    @staticmethod
    def load(spark: SparkSession, path: str, activations: list[str] | None = None) -> "FaultClassifier":
        return FaultClassifier(
            MinMaxModel.load(spark, f"{path}/scaler"),
            DenseNetwork.from_table(spark.read.parquet(f"{path}/network"), activations or FAULT_ACTIVATIONS),
        )


def deployed_classifier(scaler_table: DataFrame, model_table: DataFrame) -> FaultClassifier:
    """The deployed fault classifier from its scaler bounds and weight tables."""
    if scaler_table.count() > 1000:
        raise ValueError("scaler table is too large")
    return FaultClassifier(MinMaxModel.from_table(scaler_table), DenseNetwork.from_table(model_table, FAULT_ACTIVATIONS))
