"""Word embeddings and mean-pooled document embeddings."""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    transform,
    zeroifnull,
)

from citeloom.functions.numbers import fingerprint
from citeloom.functions.vectors import DIMENSIONS, is_finite_vector, to_lists, to_matrix
from citeloom.operators.scaling import arrow_if_small, skew_join, with_computed
from citeloom.sources import paths
from citeloom.sources.files import scan_parquet

MAX_WORDS_IN_MEMORY = 500_000


def vector_sum(vector: Column) -> Column:
    """Return an aggregate expression for the element-wise sum of an array column."""
    return vector_to_array(Summarizer.sum(array_to_vector(vector)))


class WordModel:
    """An embedding table of ``word`` and ``weights``.

    Words without ``dimensions`` finite weights are treated as out of vocabulary.
    """

    def __init__(
        self,
        vectors: DataFrame,
        dimensions: int = DIMENSIONS,
        max_in_memory: int = MAX_WORDS_IN_MEMORY,
    ) -> None:
        self.vectors = vectors.where(
            is_finite_vector(col("weights"), dimensions)
        ).select("word", "weights")
        self.dimensions = dimensions
        self.max_in_memory = max_in_memory

    @classmethod
    def from_mllib(cls, model: Word2VecModel) -> "WordModel":
        """Create a model from the vectors of a trained MLlib ``Word2VecModel``."""
        vectors = model.getVectors().select(
            "word", vector_to_array(col("vector"), "float32").alias("weights")
        )
        return cls(vectors, model.getVectorSize())

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, dimensions: int = DIMENSIONS
    ) -> "WordModel":
        """Load a model from a Parquet table or a saved MLlib ``Word2VecModel``."""
        if paths.exists(spark, f"{path}/metadata"):
            return cls.from_mllib(Word2VecModel.load(path))
        return cls(scan_parquet(spark, path), dimensions)

    def embed(self, documents: DataFrame) -> DataFrame:
        """Add ``token_count``, ``known_count`` and ``features``, the mean vector of the ``tokens`` column.

        Out-of-vocabulary tokens count as zero vectors in the mean, so a document with no known tokens gets a zero
        vector. A model that fits in memory is broadcast to avoid a shuffle; a larger one is joined with the tokens.
        """
        if self._in_memory is None:
            return self._embed_by_join(documents)
        # A plain projection lets this UDF share a Python worker with an immediately preceding tokenizer.
        embedded = documents.withColumn("_embedding", self._in_memory("tokens"))
        embedded = with_computed(embedded, "_embedding", col("_embedding"))
        return embedded.select(*documents.columns, "_embedding.*")

    @cached_property
    def _in_memory(self) -> Callable[[Column | str], Column] | None:
        table = arrow_if_small(self.vectors, self.max_in_memory)
        if table is None:
            return None
        stored_dtype = table.schema.field("weights").type.value_type.to_pandas_dtype()
        weights = to_matrix(table["weights"], self.dimensions).astype(stored_dtype)
        broadcast_model = self.vectors.sparkSession.sparkContext.broadcast(
            (table["word"].combine_chunks(), weights)
        )

        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (_mean_vectors(tokens, *broadcast_model.value) for tokens in batches)

        return arrow_udf(
            embed, "struct<token_count int, known_count int, features array<double>>"
        )

    def _embed_by_join(self, documents: DataFrame) -> DataFrame:
        keyed = documents.withColumn("_text", fingerprint("tokens"))
        tokens = (
            keyed.select("_text", "tokens")
            .distinct()
            .select("_text", explode("tokens").alias("word"))
        )
        matched = skew_join(tokens, self.vectors, "word")
        sums = matched.groupBy("_text").agg(
            count("*").alias("_known"), vector_sum(col("weights")).alias("_sum")
        )
        mean = transform("_sum", lambda weight: weight / size("tokens"))
        return skew_join(keyed, sums, "_text", "left").select(
            *documents.columns,
            size("tokens").alias("token_count"),
            zeroifnull("_known").cast("int").alias("known_count"),
            coalesce(mean, array_repeat(lit(0.0), self.dimensions)).alias("features"),
        )


def _mean_vectors(
    tokens: pa.ListArray, vocabulary: pa.Array, weights: np.ndarray
) -> pa.StructArray:
    word_indices = pc.index_in(tokens.flatten(), value_set=vocabulary)
    doc_indices = (
        pc.list_parent_indices(tokens).filter(word_indices.is_valid()).to_numpy()
    )
    known_counts = np.bincount(doc_indices, minlength=len(tokens)).astype(np.int32)
    token_counts = pc.fill_null(tokens.value_lengths(), 0).to_numpy()
    sums = np.zeros((len(tokens), weights.shape[1]))
    for doc_sum, indices in zip(
        sums,
        np.split(word_indices.drop_null().to_numpy(), np.cumsum(known_counts)[:-1]),
    ):
        weights.take(indices, axis=0).sum(axis=0, dtype=np.float64, out=doc_sum)
    columns = [
        pa.array(token_counts),
        pa.array(known_counts),
        to_lists(sums / np.maximum(token_counts, 1)[:, None]),
    ]
    return pa.StructArray.from_arrays(
        columns, ["token_count", "known_count", "features"]
    )
