"""Nearest-neighbour search using randomly rotated binary codes (RaBitQ: Gao and Long, 2024).

Each vector is centred, normalised, randomly rotated and quantized to its sign bits. Popcounts then estimate
its inner product with a query within a known error bound. Exact distances are computed only for candidates
that the bound cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marginloom.llm.arrays import to_binary_array, get_bytes_and_offsets
from marginloom.llm.frames import configure_workers, materialize

_QUERY_BITS = 4
_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "variant": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class Quantizer:
    """Centroid and random rotation shared by an index and its queries."""

    centre: np.ndarray
    bits: int
    seed: int

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's rotated unit direction and distance from the centroid."""
        residuals = vectors - self.centre
        radii = np.linalg.norm(residuals, axis=-1, keepdims=True)
        rotation = _random_rotation(len(self.centre), self.bits, self.seed)
        return (residuals / np.where(radii > 0, radii, 1)) @ rotation, radii[..., 0]


@dataclass(frozen=True)
class VectorIndex:
    """An index of `size` quantized vectors.

    `rows` has columns `vec_id`, `embedding`, the bit-packed `code`, `radius` and `alignment` (the cosine
    similarity between the code and the vector's rotated direction).
    """

    rows: DataFrame
    size: int
    quantizer: Quantizer


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> VectorIndex:
    """Quantize each `embedding` and write it to shared storage with its `vec_id`.

    Codes have one bit per dimension, with a minimum of `min_bits`. Rows are dropped if the id is null or the
    vector is null, all zeros, has non-finite values or is not of the most common dimension. Duplicate rows
    and other columns are also dropped. Empty input produces an index that returns no results.
    """
    configure_workers(vectors.sparkSession)
    valid_vectors = _filter_valid_vectors(vectors)
    length_counts = valid_vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    dimension = most_common["length"] if most_common else 1
    valid_vectors = valid_vectors.where(F.size("embedding") == dimension)

    centroid = np.zeros(dimension)
    for axis, mean in (
        valid_vectors.select(posexplode("embedding"))
        .groupBy("pos")
        .avg("col")
        .collect()
    ):
        # Round so that the codes do not depend on floating-point summation order.
        centroid[axis] = float(f"{mean:.6g}")
    quantizer = Quantizer(centroid, 64 * math.ceil(max(dimension, min_bits) / 64), seed)
    schema = (
        f"{valid_vectors.schema.toDDL()}, code binary, radius double, alignment double"
    )
    encoded = materialize(
        valid_vectors.distinct().mapInArrow(partial(_encode, quantizer), schema),
        "vector-index",
    )
    return VectorIndex(encoded, encoded.count(), quantizer)


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    z_score: float = 3.0,
    block_values: int = 1 << 22,
) -> DataFrame:
    """Return each query's `k` nearest neighbours as `query_id`, 1-based `rank`, `vec_id` and `score`.

    `score` is the Euclidean distance. Queries have the same columns as the index input, and invalid queries
    return no results. Each query's own id is excluded, and ties go to the smaller id. A candidate is pruned
    only if its estimate is `z_score` standard errors beyond the k-th distance. Queries and indexed vectors
    are compared in blocks of about `block_values` values, so neither side has to fit in memory.
    """
    spark = queries.sparkSession
    quantizer = index.quantizer
    dimension = len(index.quantizer.centre)
    configure_workers(spark)
    queries = (
        _filter_valid_vectors(queries)
        .where(F.size("embedding") == dimension)
        .distinct()
    )
    num_query_blocks = max(1, math.ceil(queries.count() * dimension / block_values))
    num_index_blocks = max(
        math.ceil(index.size * dimension / block_values),
        spark.sparkContext.defaultParallelism,
    )

    def hash_to_block(num_blocks: int) -> Column:
        return pmod(F.hash("vec_id", "embedding"), lit(num_blocks))

    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    tile_keys = ["query_block", "row_block"]
    index_rows = index.rows.withColumn("row_block", hash_to_block(num_index_blocks))
    # `variant` separates the results of different query vectors that share an id.
    queries = queries.withColumns(
        {
            "variant": xxhash64("embedding"),
            "query_block": hash_to_block(num_query_blocks),
        }
    )

    def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        batches = (
            _search_top_k(quantizer, query_block, index_block, k, z_score)
            if query_block and index_block
            else []
        )
        return pa.Table.from_batches(batches, _NEIGHBOUR_SCHEMA).combine_chunks()

    rank_window = Window.partitionBy("query_id", "variant").orderBy("score", "vec_id")
    return (
        queries.withColumn("row_block", explode_block_ids(num_index_blocks))
        .groupBy(tile_keys)
        .cogroup(
            index_rows.withColumn(
                "query_block", explode_block_ids(num_query_blocks)
            ).groupBy(tile_keys)
        )
        .applyInArrow(search_tile, from_arrow_schema(_NEIGHBOUR_SCHEMA))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def estimate_cosines(
    codes: np.ndarray, alignments: np.ndarray, direction: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate cosine similarities between a rotated direction and encoded vectors, with standard errors.

    `codes` has one row per 64-bit word and one column per vector. The direction is quantized to four bits
    per component, so each inner product takes four AND-and-popcount passes.
    """
    bits, min_value = len(direction), direction.min()
    step = (direction.max() - min_value) / (2**_QUERY_BITS - 1)
    levels = np.rint((direction - min_value) / (step or 1)).astype(np.uint8)
    level_sums = np.zeros(codes.shape[1])
    for bit_index in range(_QUERY_BITS):
        bit_plane = np.packbits(levels >> bit_index & 1).view(np.uint64)
        level_sums += (
            np.bitwise_count(codes & bit_plane[:, None]).sum(axis=0, dtype=np.int32)
            << bit_index
        )
    masked_sums = step * level_sums + min_value * np.bitwise_count(codes).sum(
        axis=0, dtype=np.int32
    )
    inner_products = (
        2 * masked_sums - step * levels.sum() - min_value * bits
    ) / math.sqrt(bits)
    variances = np.maximum(1 - alignments**2, 0) / (bits - 1) + step**2 / 12
    return inner_products / alignments, np.sqrt(variances) / alignments


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    return vectors.select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    ).where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


@lru_cache(maxsize=1)
def _random_rotation(dimension: int, bits: int, seed: int) -> np.ndarray:
    """Return the first `dimension` rows of a random orthogonal matrix. The rest only multiply zero padding."""
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((bits, dimension))
    ).Q.T


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _encode(
    quantizer: Quantizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        directions, radii = quantizer.directions(_to_matrix(batch["embedding"]))
        codes = to_binary_array(
            np.packbits(directions > 0, axis=1), np.arange(len(radii) + 1)
        )
        alignments = np.where(
            radii > 0, np.abs(directions).sum(axis=1) / math.sqrt(quantizer.bits), 1
        )
        names = [*batch.column_names, "code", "radius", "alignment"]
        yield pa.record_batch([*batch.columns, codes, radii, alignments], names)


def _search_top_k(
    quantizer: Quantizer,
    queries: pa.Table,
    index_rows: pa.Table,
    k: int,
    z_score: float,
) -> Iterator[pa.RecordBatch]:
    index_rows = index_rows.sort_by("vec_id")
    ids, radii, alignments = (
        index_rows[name].to_numpy() for name in ("vec_id", "radius", "alignment")
    )
    vectors = _to_matrix(index_rows["embedding"].combine_chunks())
    codes = np.ascontiguousarray(
        get_bytes_and_offsets(index_rows["code"])[0]
        .view(np.uint64)
        .reshape(len(ids), -1)
        .T
    )
    query_vectors = _to_matrix(queries["embedding"].combine_chunks())
    for query_id, variant, query in zip(
        queries["vec_id"], queries["variant"], query_vectors
    ):
        candidates = np.flatnonzero(ids != query_id.as_py())
        if len(candidates) > k:
            direction, radius = quantizer.directions(query)
            cosines, std_errors = estimate_cosines(codes, alignments, direction)
            lower_bounds = (
                radii**2
                + radius**2
                - 2 * radii * radius * (cosines + z_score * std_errors)
            )[candidates]
            initial_top_k = np.argpartition(lower_bounds, k - 1)[:k]
            threshold = (
                np.square(vectors[candidates[initial_top_k]] - query).sum(axis=1).max()
            )
            # Allow for rounding error so ties are not pruned when the query is the centroid and the bound is exact.
            is_candidate = lower_bounds <= threshold * (1 + 1e-9)
            is_candidate[initial_top_k] = True
            candidates = candidates[is_candidate]
        distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
        top_k = np.argsort(distances, kind="stable")[:k]
        query_columns = [
            pa.repeat(query_id, len(top_k)),
            pa.repeat(variant, len(top_k)),
        ]
        yield pa.record_batch(
            [*query_columns, ids[candidates[top_k]], distances[top_k]],
            schema=_NEIGHBOUR_SCHEMA,
        )
