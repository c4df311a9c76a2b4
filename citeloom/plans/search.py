"""Exact and approximate nearest-neighbour search for articles, by text query or by similarity to another article."""

import hashlib
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from citeloom.functions.vectors import is_finite_nonzero_vector
from citeloom.operators import search, vector_index
from citeloom.operators.embedding import WordModel
from citeloom.operators.tokenizer import Tokenizer
from citeloom.operators.vector_index import VectorIndex
from citeloom.plans.text import read_tokenizer, read_word_model
from citeloom.sources.files import create_inline_table, scan_parquet, write_csv
from citeloom.sources.tables import read_table
from citeloom.workspace import materialize, new_run_dir

# The number of results per query that the text search index is tuned for. Larger requests probe more cells.
INDEXED_TOP_N = 50

# Short text queries are more ambiguous than the articles the index is tuned on, so they need a wider search.
TYPED_SEARCH_EFFORT = 2.0


def write_hits(
    hits: DataFrame, output_dir: str, single_file: bool = True
) -> tuple[DataFrame, str]:
    """Write sorted hits as headerless CSV to a new directory under ``output_dir``; return the hits and that path."""
    hits = materialize(hits, "hits")
    results_dir = (
        f"{output_dir}/search-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    write_csv(hits.orderBy("request_id", "rank"), results_dir, single_file=single_file)
    return hits, results_dir


def search_corpus(
    spark: SparkSession,
    corpus_path: str,
    query: str,
    top_n: int,
    model_path: str,
    lexicon_path: str,
    output_dir: str,
) -> tuple[DataFrame, str]:
    """Search a stored corpus for one text query, and return the ``top_n`` hits and their CSV output directory."""
    request = create_inline_table(
        spark, [(1, query, top_n)], "request_id long, query_text string, top_n int"
    )
    corpus = search.with_list_features(scan_parquet(spark, corpus_path)).select(
        "_id", "title", "abstract", "features"
    )
    tokenizer = Tokenizer(scan_parquet(spark, lexicon_path))
    model = WordModel.load(spark, model_path)
    return write_hits(
        search.semantic_search(request, corpus, tokenizer, model), output_dir
    )


def corpus_version(articles: DataFrame) -> str:
    """Return a fingerprint of the corpus, hashed from its ids and its file paths, sizes and modification times.

    The vectors themselves are read only if the DataFrame has no input files.
    """

    def compute_checksum(df: DataFrame) -> tuple:
        return tuple(
            df.agg(count("*"), F.sum(xxhash64(*df.columns).cast("decimal(20)"))).first()
        )

    files = articles.inputFiles()
    source_df = (
        articles.sparkSession.read.load(files, "binaryFile").drop("content")
        if files
        else articles
    )
    return hashlib.sha256(
        repr(
            (compute_checksum(articles.select("_id")), compute_checksum(source_df))
        ).encode()
    ).hexdigest()[:24]


def search_with_index(
    requests: DataFrame,
    articles: DataFrame,
    index_path: str,
    tokenizer: Tokenizer,
    model: WordModel,
) -> DataFrame:
    """Run text queries against a vector index under ``index_path``, building it once per corpus version."""
    index_path = f"{index_path}/{corpus_version(articles)}"
    index = VectorIndex.open(articles.sparkSession, index_path) or VectorIndex.build(
        vector_index.searchable(articles, model.dimensions),
        index_path,
        INDEXED_TOP_N,
        model.dimensions,
    )
    return index.search(
        search.embed_requests(requests, tokenizer, model), TYPED_SEARCH_EFFORT
    )


def find_similar_articles(
    articles: DataFrame, article_id: str | None = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` other articles most similar to ``article_id`` (default: the smallest id with a valid vector)."""
    valid_df = articles.filter(is_finite_nonzero_vector(col("features"))).select(
        "_id", "features"
    )
    # Try the minimum id first to avoid validating every vector: it is cheap to find and its vector is usually valid.
    query_row = valid_df.filter(
        col("_id") == (article_id or articles.agg(F.min("_id")).first()[0])
    ).first()
    if query_row is None and article_id is None:
        query_row = valid_df.orderBy("_id").first()
    if query_row is None:
        return search.top_k_similar(articles.limit(0), [0.0], k)
    return search.top_k_similar(
        articles.filter(col("_id") != query_row["_id"]), query_row.features, k
    )


def _read_search_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "search_requests"), read_table(
        spark, data_dir, "article_vectors"
    )


def search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact similarity search for each text query, and also write the hits as CSV."""
    requests, articles = _read_search_inputs(spark, data_dir)
    hits = search.semantic_search(
        requests,
        articles,
        read_tokenizer(spark, data_dir),
        read_word_model(spark, data_dir),
    )
    return write_hits(hits, new_run_dir(spark, "searches"))[0]


def approx_search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an approximate similarity search for each text query using a persisted vector index."""
    requests, articles = _read_search_inputs(spark, data_dir)
    models = read_tokenizer(spark, data_dir), read_word_model(spark, data_dir)
    return search_with_index(
        requests, articles, new_run_dir(spark, "article-index"), *models
    )


def top_similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five articles most similar to the first article, by id, that has a valid vector."""
    return find_similar_articles(
        read_table(spark, data_dir, "article_vectors").select(
            "_id", "title", "features"
        )
    )


def approx_related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five approximate nearest neighbours of each article, excluding the article itself."""
    articles = read_table(spark, data_dir, "article_vectors")
    return vector_index.related_articles(articles, new_run_dir(spark, "article-index"))
