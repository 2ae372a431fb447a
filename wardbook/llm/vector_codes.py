"""Compress vectors to one byte per subvector by product quantization in exact integer arithmetic."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import mode

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    asc_nulls_last,
    call_function,
    col,
    forall,
    lit,
    pmod,
    when,
)

from wardbook.llm.arrays import to_list_array
from wardbook.llm.grid_search import MAX_COORDINATE, MAX_DISTANCE, GridSearch

NUM_SUBVECTORS = 16
CODEBOOK_SIZE = 64
TRAINING_ITERATIONS = 2
SCALE = 256


@dataclass(frozen=True)
class Quantizer:
    """Integer `codebooks` of shape (subvector, centroid, dimension) for vectors scaled by `scale`."""

    codebooks: np.ndarray
    scale: int = SCALE

    @classmethod
    def from_table(cls, codebooks_df: DataFrame) -> "Quantizer":
        """Load a quantizer from the rows produced by `to_table`, in any order."""
        rows = codebooks_df.orderBy("part").collect()
        codebooks = np.array([row.entries for row in rows], np.int64)
        if not codebooks.size:
            codebooks = codebooks.reshape(len(rows), 0, 0)
        return cls(codebooks, rows[0].scale)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to one (`part`, `entries`, `scale`) row per codebook, to store with the codes."""
        rows = [
            (index, codebook.tolist(), self.scale)
            for index, codebook in enumerate(self.codebooks)
        ]
        return spark.createDataFrame(
            rows, "part int, entries array<array<long>>, scale long"
        )

    @property
    def dimensions(self) -> int:
        """The length of the vectors that can be encoded."""
        return self.codebooks.shape[0] * self.codebooks.shape[2]

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add or replace the `code` and quantization `error` of each `embedding`.

        A code has one byte per subvector: the index of the nearest centroid, with ties going to the
        lowest index. The error is the sum of squared distances to those centroids, capped at the
        maximum long value. Both are null if the vector is null, has the wrong length or contains a
        null or non-finite component. Rows are encoded independently without a shuffle, and other
        columns pass through.
        """

        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            searchers = [GridSearch(codebook) for codebook in self.codebooks]
            for embeddings in batches:
                centroid_ids, distances = _assign_nearest_centroids(
                    self._parts(embeddings), searchers
                )
                codes = pa.array(
                    map(bytes, centroid_ids.T.astype(np.uint8)), pa.binary()
                )
                encoded = pa.StructArray.from_arrays(
                    [codes, _sum_distances(distances)], ["code", "error"]
                )
                yield _scatter_to_non_null(embeddings, encoded)

        encoded = lit(None).cast("struct<code: binary, error: long>")
        if self.dimensions:
            valid_embedding = when(_is_usable(self.dimensions), col("embedding"))
            encoded = arrow_udf(encode_batches, "code binary, error long")(
                valid_embedding
            )
        return vectors.withColumns({"code": encoded["code"], "error": encoded["error"]})

    def decode(self, code_col: str = "code") -> Column:
        """Reconstruct each vector by concatenating its centroids and dividing by the scale."""
        num_subvectors = len(self.codebooks)

        def decode_batch(codes: pa.Array) -> pa.Array:
            centroid_ids = np.frombuffer(
                b"".join(codes.drop_null().to_pylist()), np.uint8
            )
            values = (
                self.codebooks[
                    np.arange(num_subvectors), centroid_ids.reshape(-1, num_subvectors)
                ]
                / self.scale
            )
            vectors = to_list_array(
                values.ravel(), np.arange(len(values) + 1) * self.dimensions
            )
            return _scatter_to_non_null(codes, vectors)

        return arrow_udf(decode_batch, "array<double>")(code_col)

    def refined(self, vectors: DataFrame) -> "Quantizer":
        """Run one k-means step, moving each centroid to the floored mean of its subvectors, if any.

        Each task pre-aggregates its vectors, so its output is bounded by the size of the codebooks.
        The high and low 32 bits are summed separately to avoid overflow on large components.
        """
        num_subvectors, codebook_size, subvector_dim = self.codebooks.shape

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            searchers = [GridSearch(codebook) for codebook in self.codebooks]
            high_sums, low_sums = np.zeros(
                (2, num_subvectors, codebook_size, subvector_dim), np.int64
            )
            counts = np.zeros((num_subvectors, codebook_size), np.int64)
            for batch in batches:
                subvectors = self._parts(batch["embedding"])
                assignments = (
                    np.arange(num_subvectors)[:, None],
                    _assign_nearest_centroids(subvectors, searchers)[0],
                )
                if np.abs(subvectors).max(initial=0) >= 2**32:
                    high_bits, subvectors = np.divmod(subvectors, 2**32)
                    np.add.at(high_sums, assignments, high_bits)
                np.add.at(low_sums, assignments, subvectors)
                np.add.at(counts, assignments, 1)
            counts = counts.repeat(subvector_dim)
            used_indices = np.flatnonzero(counts)
            sums = {
                "high": high_sums.ravel()[used_indices],
                "low": low_sums.ravel()[used_indices],
            }
            yield pa.record_batch(
                {"place": used_indices, **sums, "n": counts[used_indices]}
            )

        total = F.sum(col("high").cast("decimal(20)") * 2**32 + col("low"))
        count = F.sum("n")
        flat_indices, means = (
            vectors.select("embedding")
            .where(_is_usable(self.dimensions))
            .mapInArrow(compute_partial_sums, "place long, high long, low long, n long")
            .groupBy("place")
            .agg(call_function("div", total - pmod(total, count), count))
            .toArrow()
            .columns
        )
        codebooks = self.codebooks.copy()
        codebooks.flat[flat_indices.to_numpy()] = means.to_numpy()
        return replace(self, codebooks=codebooks)

    def _parts(self, embeddings: pa.ListArray) -> np.ndarray:
        return _to_integer_subvectors(
            embeddings, self.dimensions, len(self.codebooks), self.scale
        )


def train_quantizer(
    vectors: DataFrame,
    num_subvectors: int = NUM_SUBVECTORS,
    codebook_size: int = CODEBOOK_SIZE,
    num_iterations: int = TRAINING_ITERATIONS,
    scale: int = SCALE,
) -> Quantizer:
    """Train a codebook for each of `num_subvectors` equal, contiguous slices of `embedding`.

    Each component x is converted to the integer floor(`scale` * x). The codebooks are initialized
    from the `codebook_size` vectors with the smallest `vec_id`, or from all vectors if there are
    fewer, then refined over the whole table `num_iterations` times. The result does not depend on
    how the table is partitioned.

    Vectors are ignored if they are null or empty, cannot be split evenly, contain a null or
    non-finite component, or differ from the most common length among the initial vectors. Null ids
    sort last, ties on id are broken by vector, and duplicate rows all count. No other columns are
    read. If there are no valid vectors, the codebooks are empty and encode nothing.

    The codebooks hold 64-bit integers, so at the default scale components are clipped to a
    magnitude of 2**53. Smaller components are handled exactly.
    """
    if num_subvectors < 1 or not 1 <= codebook_size <= 256 or num_iterations < 0:
        raise ValueError(
            "There must be a part, 1 to 256 entries, and no negative number of rounds"
        )

    def select_seeds(condition: Column) -> pa.ListArray:
        candidates = vectors.select("vec_id", "embedding").where(condition)
        ordered = candidates.orderBy(asc_nulls_last("vec_id"), "embedding")
        return ordered.limit(codebook_size).toArrow()["embedding"].combine_chunks()

    length = array_size("embedding")
    seeds = select_seeds((length > 0) & (length % num_subvectors == 0) & _is_finite())
    seed_lengths = seeds.value_lengths().to_pylist()
    if not seed_lengths:
        return Quantizer(np.zeros((num_subvectors, 0, 0), np.int64), scale)
    if len(set(seed_lengths)) > 1:
        seeds = select_seeds(_is_usable(mode(seed_lengths)))
    quantizer = Quantizer(
        _to_integer_subvectors(seeds, mode(seed_lengths), num_subvectors, scale), scale
    )
    for _ in range(num_iterations):
        quantizer = quantizer.refined(vectors)
    return quantizer


def _is_finite() -> Column:
    return forall("embedding", lambda value: F.abs(value) < float("inf"))


def _is_usable(dimensions: int) -> Column:
    return (array_size("embedding") == dimensions) & _is_finite()


def _to_integer_subvectors(
    embeddings: pa.ListArray, dimensions: int, num_subvectors: int, scale: int
) -> np.ndarray:
    """Convert non-null vectors to scaled integers of shape (subvector, vector, dimension)."""
    limit = MAX_COORDINATE / scale
    values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    integers = np.floor(values.clip(-limit, limit) * scale).astype(np.int64)
    return np.ascontiguousarray(
        integers.reshape(-1, num_subvectors, dimensions // num_subvectors).swapaxes(
            0, 1
        )
    )


def _assign_nearest_centroids(
    subvectors: np.ndarray, searchers: list[GridSearch]
) -> np.ndarray:
    """Return nearest centroid indices and squared distances, each of shape (subvector, vector)."""
    return np.stack(
        [searcher.nearest(points) for searcher, points in zip(searchers, subvectors)],
        axis=1,
    )


def _sum_distances(distances: np.ndarray) -> np.ndarray:
    """Sum distances across subvectors, saturating at `MAX_DISTANCE`."""
    total = np.zeros(distances.shape[1], np.int64)
    for subvector_distances in distances:
        total += np.minimum(subvector_distances, MAX_DISTANCE - total)
    return total


def _scatter_to_non_null(inputs: pa.Array, results: pa.Array) -> pa.Array:
    """Align `results` with the non-null positions of `inputs`, leaving nulls elsewhere."""
    is_valid = inputs.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
