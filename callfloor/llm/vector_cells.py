"""Voronoi partitioning of a vector space, used to prune nearest neighbor searches."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS_PER_CELL = 32
_FIT_ITERATIONS = 8
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Cells:
    """Voronoi cells that map each vector to its nearest centroid. Vectors with a mismatched dimension map to cell 0."""

    centers: np.ndarray

    @classmethod
    def fit(cls, vectors_df: DataFrame, num_rows: int, num_cells: int) -> "Cells":
        """Fit up to ``num_cells`` k-means centroids, sampling at most :data:`SAMPLE_ROWS_PER_CELL` rows per cell.

        Centroids affect only search cost, not results. Only vectors with the sample's most common dimension are used.
        """
        if num_cells <= 1:
            return cls(np.empty((1, 0)))
        sample_size = num_cells * SAMPLE_ROWS_PER_CELL
        row_hash = F.xxhash64("embedding", "vec_id")
        sample_df = (
            vectors_df.filter(
                F.pmod(row_hash, F.lit(max(num_rows // sample_size, 1))) == 0
            )
            .orderBy(row_hash)
            .limit(sample_size)
        )
        embeddings = (
            sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
        )
        if not len(embeddings):
            return cls(np.empty((1, 0)))
        dimensions = pc.list_value_length(embeddings).to_numpy()
        sample = as_matrix(
            embeddings.filter(dimensions == np.bincount(dimensions).argmax())
        )
        model = cls(sample[:num_cells])
        for _ in range(_FIT_ITERATIONS):
            cell_ids = model._remoteness(sample).argmin(axis=1)
            model = cls(
                np.array(
                    [
                        sample[cell_ids == cell].mean(axis=0)
                        for cell in np.unique(cell_ids)
                    ]
                )
            )
        return model

    def home(self) -> Column:
        """Return the ID of the cell containing each row's ``embedding``."""

        def assign_cells(embeddings: pa.Array) -> pa.Array:
            cell_ids = np.zeros(len(embeddings), np.int32)
            dim_matches = (
                pc.list_value_length(embeddings).to_numpy() == self.centers.shape[1]
            )
            if dim_matches.any():
                cell_ids[dim_matches] = self._remoteness(
                    as_matrix(embeddings.filter(dim_matches))
                ).argmin(axis=1)
            return pa.array(cell_ids)

        return (
            F.arrow_udf(assign_cells, "int")("embedding")
            if len(self.centers) > 1
            else F.lit(0)
        )

    def reached(self) -> Column:
        """Return the candidate cells for each row's ``embedding`` and ``radius``. See :meth:`within`."""

        def find_candidate_cells(embeddings: pa.Array, radii: pa.Array) -> pa.Array:
            queries = (
                embedding.values.to_numpy().astype(np.float64)
                for embedding in embeddings
            )
            return pa.array(
                list(map(self.within, queries, radii.to_pylist())), pa.list_(pa.int32())
            )

        return F.arrow_udf(find_candidate_cells, "array<int>")("embedding", "radius")

    def within(self, query: np.ndarray, radius: float) -> np.ndarray:
        """Return candidate cells: those whose bisector with the query's cell is within ``radius`` of the query."""
        if len(query) != self.centers.shape[1]:
            return np.zeros(1, np.int32)
        distances = self._remoteness(query)
        query_cell = distances.argmin()
        centroid_distances = np.linalg.norm(
            self.centers - self.centers[query_cell], axis=1
        )
        margins = (
            distances
            - distances[query_cell]
            - _ROUNDING_TOLERANCE * (np.abs(distances).max() + query @ query)
        )
        with np.errstate(invalid="ignore"):
            return np.flatnonzero(~(margins > 2 * radius * centroid_distances)).astype(
                np.int32
            )

    def _remoteness(self, vectors: np.ndarray) -> np.ndarray:
        """Return the squared distance to each centroid, minus the vector's squared norm."""
        return np.square(self.centers).sum(axis=1) - 2 * vectors @ self.centers.T


def as_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a float64 matrix with one row per vector."""
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
