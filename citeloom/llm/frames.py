"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length, zeroifnull

from citeloom.llm.texts import CHUNK_BYTES, iter_text_chunks


class AliasedFrame:
    """DataFrame wrapper that aliases input columns to avoid name collisions with an operator's internal columns."""

    def __init__(self, df: DataFrame):
        self._names = df.columns
        self.rows = df.toDF(*(f"_carried_{i}" for i in range(len(self._names))))

    def __getitem__(self, name: str) -> Column:
        return F.col(
            f"_carried_{[col_name.lower() for col_name in self._names].index(name)}"
        )

    def restore(self, df: DataFrame, **results: Column) -> DataFrame:
        """Select the input columns under their original names and add ``results``, replacing same-named columns."""
        input_cols = [
            results.get(name.lower(), F.col(f"_carried_{i}")).alias(name)
            for i, name in enumerate(self._names)
        ]
        input_names = {name.lower() for name in self._names}
        return df.select(
            *input_cols,
            *(
                col.alias(name)
                for name, col in results.items()
                if name not in input_names
            ),
        )


def apply_chunked_udf(
    func: Callable[[pa.RecordBatch], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    **inputs: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of the named input columns, which must include ``text``."""
    names = list(inputs)

    def map_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk)
                for chunk in iter_text_chunks(
                    [pa.record_batch(list(columns), names)], chunk_bytes
                )
            ]
        )

    return arrow_udf(map_chunks, result_type)(*inputs.values())


def sum_counts(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum per-partition count arrays of the given ``shape``, which ``accumulate`` updates in place for each batch."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            accumulate(counts, batch)
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_idx, "n": counts.ravel()[nonzero_idx]})

    sums = (
        df.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    total_counts = np.zeros(shape, np.int64)
    total_counts.ravel()[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return total_counts


def shard_count(df: DataFrame, bytes_per_shard: float) -> int:
    """Return the number of shards needed for about ``bytes_per_shard`` bytes of the ``text`` column in each."""
    total_bytes = df.select(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 0
    return int(total_bytes // bytes_per_shard) + 1
