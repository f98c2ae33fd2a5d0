"""Shared vector search utilities that run a query set against all vectors, in blocks that fit in a single task."""

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

BLOCK_SIZE = 8192
_QUERY_BLOCK_FACTOR = 4


class BlockIndex(Protocol):
    """A search index over the rows of one matrix."""

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate row indices and their exact scores, including the top `k` found and any ties."""


def is_finite(vector: Column | str) -> Column:
    """Check that every component is finite. The result is never true for a null vector or a null component."""
    return forall(vector, lambda component: F.abs(component) < math.inf)


def search_in_blocks(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    index_factory: Callable[[np.ndarray], BlockIndex],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each query's top `k` vectors as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an `embedding`, whose element type is also the score type. They are
    hash-partitioned into blocks by id, so duplicate vectors do not cause skew. Each task indexes one vector block and
    searches it for one query block, passing only `k` rows per query and block to the final ranking. Ties go to the
    smaller id.

    A query never matches the vector with its own id or vectors of a different dimension. Rows with a null id are
    dropped, and duplicate ids keep only the maximum vector. If there are fewer than `k` candidates, all are returned.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    num_blocks = max(1, math.ceil(vectors_df.count() / block_size))
    num_query_blocks = max(
        1, math.ceil(queries_df.count() / (block_size * _QUERY_BLOCK_FACTOR))
    )

    def search_block(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        (query_ids, query_matrix), (ids, matrix) = _to_numpy(query_block), _to_numpy(
            vector_block
        )
        results = [(ids[:0], ids[:0], matrix.ravel()[:0])]
        if len(query_block) and len(vector_block):
            index = index_factory(matrix)
            for query_id, query in zip(query_ids, query_matrix):
                rows, scores = index.search(query, k + 1)
                order = np.lexsort((~ids[rows], scores))[::-1]
                top_k = order[ids[rows[order]] != query_id][:k]
                results.append(
                    (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    query_blocks_df = _assign_block_pairs(
        queries_df, own=("query_block", num_query_blocks), every=("block", num_blocks)
    )
    vector_blocks_df = _assign_block_pairs(
        vectors_df, own=("block", num_blocks), every=("query_block", num_query_blocks)
    )
    group_keys = ["query_block", "block", "dimensions"]
    score_type = vectors_df.schema["embedding"].dataType.elementType.simpleString()
    cogrouped = query_blocks_df.groupBy(*group_keys).cogroup(
        vector_blocks_df.groupBy(*group_keys)
    )
    candidates_df = cogrouped.applyInArrow(
        search_block, f"query_id BIGINT, vec_id BIGINT, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _assign_block_pairs(
    df: DataFrame, own: tuple[str, int], every: tuple[str, int]
) -> DataFrame:
    """Deduplicate by id, hash each row to one of its `own` blocks and replicate it for `every` block of the other table."""
    by_id = df.filter("vec_id IS NOT NULL").groupBy(
        col("vec_id").cast("bigint").alias("id")
    )
    return by_id.agg(F.max("embedding").alias("vector")).withColumns(
        {
            own[0]: pmod(xxhash64("id"), lit(own[1])).cast("int"),
            every[0]: explode(sequence(lit(0), lit(every[1] - 1))),
            "dimensions": size("vector"),
        }
    )


def _to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), components.reshape(
        len(table), len(components) // max(1, len(table))
    )
