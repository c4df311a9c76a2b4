"""Exact cosine search: every request is compared with every article in one scan of the corpus."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from citeloom.functions.numbers import fingerprint
from citeloom.functions.vectors import (
    DIMENSIONS,
    UNDEFINED_COSINE,
    to_matrix,
    normalize_rows,
)
from citeloom.operators.embedding import WordModel
from citeloom.operators.scaling import arrow_if_small, skew_join, task_count, top_rows
from citeloom.operators.tokenizer import Tokenizer
from citeloom.sources.files import create_inline_table
from citeloom.workspace import materialize

MAX_REQUESTS_PER_TASK = 10_000
MAX_ARTICLES_PER_TASK = 100_000
REQUEST_VECTORS = "request_id long, top_n int, features array<double>"
_SCAN_WAVES = 4
_REQUESTS_PER_PRODUCT = 128
_BEST_FIRST = [("cosim", "descending"), ("_id", "ascending")]

# Well above the rounding error of a matrix product, which varies with a row's position in the matrix.
_ROUNDING_MARGIN = 1e-12


def with_list_features(articles: DataFrame) -> DataFrame:
    """Convert ``features`` to an array of doubles if it is stored as an MLlib vector."""
    stored_as_vector = isinstance(articles.schema["features"].dataType, VectorUDT)
    return (
        articles.withColumn("features", vector_to_array(col("features")))
        if stored_as_vector
        else articles
    )


def top_k_similar(articles: DataFrame, vector: list[float], k: int) -> DataFrame:
    """Return the top ``k`` distinct articles ranked by ``cosim`` to ``vector``, breaking ties by ascending ``_id``."""
    request = create_inline_table(
        articles.sparkSession, [(0, k, vector)], REQUEST_VECTORS
    ).toArrow()
    hits = _search_broadcast(request, articles, len(vector), distinct=True).drop(
        "request_id", "top_n"
    )
    return top_rows(hits.distinct(), [desc("cosim"), "_id"], k)


def embed_requests(
    requests: DataFrame, tokenizer: Tokenizer, model: WordModel
) -> DataFrame:
    """Embed each request's ``query_text``, returning ``request_id``, ``top_n`` and ``features``."""
    return model.embed(tokenizer.tokenize(requests, "query_text")).select(
        "request_id", "top_n", "features"
    )


def semantic_search(
    requests: DataFrame, articles: DataFrame, tokenizer: Tokenizer, model: WordModel
) -> DataFrame:
    """Embed text requests and run :func:`nearest_articles`. ``model`` must be the one used to embed the articles."""
    return nearest_articles(
        embed_requests(requests, tokenizer, model), articles, model.dimensions
    )


def nearest_articles(
    requests: DataFrame,
    articles: DataFrame,
    dimensions: int = DIMENSIONS,
    max_requests: int = MAX_REQUESTS_PER_TASK,
) -> DataFrame:
    """Return each request's ``top_n`` articles as ``request_id``, ``rank``, the metadata columns and ``cosim``.

    Rows are ranked by descending cosine similarity, then by ``_id``; duplicate rows are ranked separately. Up to
    ``max_requests`` requests are broadcast, and each task keeps only its local top hits, so the corpus is not shuffled.
    Larger request sets are searched in groups of that size. Only ids and vectors are shuffled to those groups, and the
    metadata columns are joined back to the top hits.
    """
    metadata_cols = [name for name in articles.columns if name != "features"]
    requests = requests.select("request_id", "top_n", "features").where(
        col("top_n") > 0
    )
    collected = arrow_if_small(requests, max_requests)
    if collected is not None:
        return _rank_hits(_search_broadcast(collected, articles, dimensions)).select(
            "request_id", "rank", *metadata_cols, "cosim"
        )
    keyed = articles.withColumn("_row", fingerprint(*metadata_cols))
    hits = _search_tiled(
        requests, keyed.select("_id", "_row", "features"), dimensions, max_requests
    )
    top_hits = materialize(_rank_hits(hits), "hits")
    metadata = (
        keyed.drop("features")
        .join(top_hits.select("_row").distinct(), "_row", "left_semi")
        .distinct()
    )
    return skew_join(top_hits.drop("_id"), metadata, "_row").select(
        "request_id", "rank", *metadata_cols, "cosim"
    )


def _rank_hits(hits: DataFrame) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("request_id").orderBy(desc("cosim"), asc_nulls_last("_id"))
    )
    return hits.withColumn("rank", rank).where(col("rank") <= col("top_n"))


def _hit_schema(request_schema: StructType, articles: DataFrame) -> StructType:
    return (
        StructType([*request_schema[:2], *articles.drop("features").schema])
        .add("cosim", DoubleType())
        .toNullable()
    )


def _search_broadcast(
    requests: pa.Table, articles: DataFrame, dimensions: int, distinct: bool = False
) -> DataFrame:
    broadcast_requests = articles.sparkSession.sparkContext.broadcast(requests)
    # Cap the number of tasks so that the number of hits to rank per request does not grow with the corpus.
    coalesced = articles.coalesce(_SCAN_WAVES * task_count(articles.sparkSession))
    return coalesced.mapInArrow(
        lambda batches: _get_top_hits(
            broadcast_requests.value, map(pa.table, batches), dimensions, distinct
        ),
        _hit_schema(from_arrow_schema(requests.schema), articles),
    )


def _search_tiled(
    requests: DataFrame, articles: DataFrame, dimensions: int, group_size: int
) -> DataFrame:
    schema = _hit_schema(requests.schema, articles)
    num_groups = math.ceil(requests.count() / group_size)
    num_shards = max(1, math.ceil(articles.count() / MAX_ARTICLES_PER_TASK))
    tiled_requests = requests.withColumn(
        "_group", pmod(F.hash("request_id"), lit(num_groups))
    )
    tiled_requests = tiled_requests.withColumn(
        "_shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    tiled_articles = articles.repartition(num_shards).withColumn(
        "_shard", spark_partition_id()
    )
    tiled_articles = tiled_articles.withColumn(
        "_group", explode(sequence(lit(0), lit(num_groups - 1)))
    )
    tile_keys = ["_group", "_shard"]
    arrow_schema = to_arrow_schema(schema)

    def search_tile(group: pa.Table, shard: pa.Table) -> pa.Table:
        hits = _get_top_hits(
            group, [shard.drop_columns(tile_keys)], dimensions, distinct=False
        )
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in hits], arrow_schema
        )

    return (
        tiled_requests.groupBy(tile_keys)
        .cogroup(tiled_articles.groupBy(tile_keys))
        .applyInArrow(search_tile, schema)
    )


def _get_top_hits(
    requests: pa.Table,
    article_batches: Iterable[pa.Table],
    dimensions: int,
    distinct: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield each request's top hits across all ``article_batches`` processed by one task."""
    queries = normalize_rows(to_matrix(requests["features"], dimensions))
    limits = requests["top_n"].to_pylist()
    top_hits: dict[int, pa.Table] = {}
    maybe_deduplicate = _deduplicate_by_id if distinct else pa.table
    for articles in map(maybe_deduplicate, filter(len, article_batches)):
        metadata = articles.drop_columns("features")
        for query_idx, indices, scores in _find_nearest_rows(queries, limits, articles):
            hits = metadata.take(indices).append_column("cosim", pa.array(scores))
            if query_idx in top_hits:
                hits = maybe_deduplicate(
                    pa.concat_tables([top_hits[query_idx], hits])
                ).sort_by(_BEST_FIRST)
            top_hits[query_idx] = hits.slice(0, limits[query_idx])
    for query_idx, hits in top_hits.items():
        request = requests.select(["request_id", "top_n"]).take(
            np.full(len(hits), query_idx)
        )
        yield from pa.table(
            [*request.columns, *hits.columns],
            [*request.column_names, *hits.column_names],
        ).to_batches()


def _deduplicate_by_id(rows: pa.Table) -> pa.Table:
    return rows.take(
        pc.index_in(rows["_id"].unique(), value_set=rows["_id"].combine_chunks())
    )


def _find_nearest_rows(
    queries: np.ndarray, limits: list[int], articles: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Find candidates with a matrix product, then rescore them row by row so that identical vectors tie exactly."""
    embeddings = normalize_rows(to_matrix(articles["features"], queries.shape[1]))
    is_nonzero = embeddings.any(axis=1)
    id_ranks = pc.rank(articles["_id"]).to_numpy()
    for start in range(0, len(queries), _REQUESTS_PER_PRODUCT):
        for query_idx, dot_products in enumerate(
            queries[start : start + _REQUESTS_PER_PRODUCT] @ embeddings.T, start
        ):
            limit = min(limits[query_idx], len(embeddings))
            is_comparable = is_nonzero & queries[query_idx].any()
            scores = np.where(is_comparable, dot_products, UNDEFINED_COSINE)
            indices = np.flatnonzero(
                scores >= np.partition(scores, -limit)[-limit] - _ROUNDING_MARGIN
            )
            rescore_indices = indices[is_comparable[indices]]
            scores[rescore_indices] = (
                embeddings[rescore_indices] * queries[query_idx]
            ).sum(axis=1)
            indices = indices[np.lexsort((id_ranks[indices], -scores[indices]))[:limit]]
            yield query_idx, indices, scores[indices]
