"""Feature vectors that keep only their values other than 0.

A table holds such a vector as ``size, indices, values``. Each category of a
one-hot encoding is a feature, and their number grows with the table, so rows
with all their values would take the most room by far wherever they are kept,
shuffled or handed to Python.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sparse_column(rows: DataFrame, features: str = "features") -> Column:
    """The vectors of a column as ``size, indices, values``, whether they are stored so or as arrays of all values."""
    column = F.col(features)
    if isinstance(rows.schema[features].dataType, T.StructType):
        return column
    indices = F.array_compact(F.transform(column, lambda x, i: F.when(x != 0, i)))
    values = F.filter(column, lambda x: x != 0).cast("array<double>")
    return F.struct(F.size(column).alias("size"), indices.alias("indices"), values.alias("values"))


def with_sparse(rows: DataFrame, features: str = "features") -> DataFrame:
    """``rows`` with the columns ``indices`` and ``values`` in place of ``features``."""
    vector = sparse_column(rows, features)
    return rows.withColumns({"indices": vector["indices"], "values": vector["values"]}).drop(features)


class SparseRows(NamedTuple):
    """Rows of a matrix: the columns of their values other than 0 and these values, filled up with zeros to equal length."""

    columns: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(table: pa.Table | pa.RecordBatch) -> "SparseRows":
        """The vectors in the columns ``indices`` and ``values``."""
        lists = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in (table["indices"], table["values"])]
        lengths = lists[0].value_lengths().to_numpy(zero_copy_only=False)
        filled = np.arange(lengths.max(initial=0)) < lengths[:, None]
        columns, values = np.zeros(filled.shape, np.int32), np.zeros(filled.shape)
        columns[filled], values[filled] = (c.flatten().to_numpy(zero_copy_only=False) for c in lists)
        return SparseRows(columns, values)

    def take(self, rows) -> "SparseRows":
        return SparseRows(self.columns[rows], self.values[rows])

    def dense(self, size: int) -> np.ndarray:
        """The rows with all their ``size`` values."""
        out = np.zeros((len(self.values), size))
        row, place = np.nonzero(self.values)
        out[row, self.columns[row, place]] = self.values[row, place]
        return out

    def among(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows with all their values in some sorted columns, and the sum of squares of each row's other values."""
        if not len(columns):
            return np.zeros((len(self.values), 0)), np.einsum("ij,ij->i", self.values, self.values)
        place = np.minimum(np.searchsorted(columns, self.columns), len(columns) - 1)
        inside = columns[place] == self.columns
        others = np.where(inside, 0.0, self.values)
        return SparseRows(place, np.where(inside, self.values, 0.0)).dense(len(columns)), np.einsum("ij,ij->i", others, others)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """The product with a matrix that has a line for each feature."""
        out = np.zeros((len(self.values), matrix.shape[1]))
        for column, value in zip(self.columns.T, self.values.T):
            out += value[:, None] * matrix[column]
        return out

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distances to ``points``, which have all their values."""
        own = np.einsum("ij,ij->i", self.values, self.values)
        return np.maximum(own[:, None] + np.einsum("ij,ij->i", points, points) - 2.0 * self.times(points.T), 0.0)


def dense_points(vectors: list) -> np.ndarray:
    """Collected ``size, indices, values`` vectors with all their values, a line for each."""
    out = np.zeros((len(vectors), max((v["size"] for v in vectors), default=0)))
    for line, vector in zip(out, vectors):
        line[vector["indices"]] = vector["values"]
    return out
