"""Sum a fixed-size NumPy statistic over a table of vectors."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from citeloom.functions.vectors import to_matrix

SUMS_PER_TASK = 24
_ROWS_PER_BLOCK = 2048

Statistic = Callable[[np.ndarray], np.ndarray]


def pack_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Pack ``features`` into binary blocks of doubles so that later passes avoid row-by-row conversion."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch.column(0), dimensions)
            for start in range(0, len(matrix), _ROWS_PER_BLOCK):
                yield pa.record_batch(
                    {"block": [matrix[start : start + _ROWS_PER_BLOCK].tobytes()]}
                )

    return vectors.select("features").mapInArrow(pack_batches, "block binary")


def sum_over_blocks(blocks: DataFrame, statistic: Statistic) -> np.ndarray:
    """Apply ``statistic`` to each flattened block and return the sum as a flat array.

    Tree aggregation limits the number of partial sums that any one task or the driver has to merge.
    """
    num_partitions = blocks.rdd.getNumPartitions()
    sums = blocks.mapInArrow(partial(_sum_partition, statistic), blocks.schema)
    while num_partitions > SUMS_PER_TASK:
        num_partitions = math.ceil(num_partitions / SUMS_PER_TASK)
        sums = sums.repartition(num_partitions).mapInArrow(
            partial(_sum_partition, np.asarray), blocks.schema
        )
    return sum(np.frombuffer(row.block) for row in sums.collect())


def _sum_partition(
    statistic: Statistic, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        statistic(np.frombuffer(block.as_buffer()))
        for batch in batches
        for block in batch.column(0)
    )
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"block": [total.tobytes()]})
