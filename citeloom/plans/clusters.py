"""Topic clustering of article embeddings, with diagnostics for choosing the number of clusters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    sort_array,
    struct,
)

from citeloom.functions.vectors import is_finite_vector
from citeloom.operators import clustering, variance
from citeloom.operators.clustering import BASELINE_K, DEFAULT_K_VALUES
from citeloom.operators.embedding import WordModel
from citeloom.operators.scaling import ensure_parallelism, top_per_group
from citeloom.operators.search import with_list_features
from citeloom.operators.tokenizer import Tokenizer, tokenize_corpus
from citeloom.plans.text import TEXT_FIELDS, read_tokenizer, read_word_model
from citeloom.sources.files import sink_parquet
from citeloom.sources.tables import read_publications, read_table
from citeloom.workspace import Scratch, new_run_dir, run_concurrently


def filter_finite_vectors(articles: DataFrame) -> DataFrame:
    """Filter a stored vector table to rows with finite ``features``, keeping duplicates and zero vectors."""
    return with_list_features(articles).filter(is_finite_vector(col("features")))


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        filter_finite_vectors(read_table(spark, data_dir, "article_vectors"))
    )


def _fit_and_reload(
    articles: DataFrame, k_values: Sequence[int], path: str
) -> dict[int, clustering.Clustering]:
    clustering.save_models(
        articles.sparkSession, clustering.kmeans_sweep(articles, k_values), path
    )
    return clustering.load_models(articles.sparkSession, path)


def _predict_clusters(
    articles: DataFrame,
    models: dict[int, clustering.Clustering],
    k_values: Sequence[int],
) -> DataFrame:
    return clustering.assign_clusters(
        articles.select("_id", "features"), models, k_values
    ).drop("features")


def store_clusters(
    articles: DataFrame, output: str, k_values: Sequence[int] = DEFAULT_K_VALUES
) -> DataFrame:
    """Fit k-means for each k on articles from :func:`filter_finite_vectors` and return the saved centroids.

    Writes the ``models`` and each model's article ``predictions`` under ``output``, then the ``costs`` per k last.
    """
    spark = articles.sparkSession
    models = clustering.kmeans_sweep(articles, k_values)
    centroids, _ = run_concurrently(
        spark,
        [
            lambda: clustering.save_models(spark, models, f"{output}/models"),
            lambda: sink_parquet(
                _predict_clusters(articles, models, k_values), f"{output}/predictions"
            ),
        ],
    )
    sink_parquet(
        clustering.elbow_table(clustering.centre_table(spark, models)),
        f"{output}/costs",
    )
    return centroids


def assign_publications_to_clusters(
    publications: DataFrame,
    tokenizer: Tokenizer,
    words: WordModel,
    model_path: str,
    output: str,
    k: int = BASELINE_K,
) -> DataFrame:
    """Embed English publications, assign each to its nearest saved centroid and overwrite ``output`` with the result.

    No model is trained. ``model_path`` holds either this library's models, selected by ``k``, or a single MLlib model.
    """
    models = clustering.load_models(publications.sparkSession, model_path)
    k = next(iter(models)) if len(models) == 1 else k
    if models and k not in models:
        raise ValueError(f"There is no model for k = {k}, only for {sorted(models)}")
    with Scratch(publications.sparkSession, "tokens") as scratch:
        # Each Python operator in a stage needs its own worker per core, so tokenization runs in a separate stage.
        documents = tokenize_corpus(
            publications if models else publications.limit(0), tokenizer
        )
        assignments = clustering.with_cluster(
            words.embed(scratch.store(documents.select("_id", "tokens"))), models, k
        )
        return sink_parquet(
            assignments.select("_id", "cluster", "squared_distance"), output
        )


def describe_clusters(
    articles: DataFrame, tokenizer: Tokenizer, k: int = BASELINE_K, num_terms: int = 10
) -> DataFrame:
    """Fit k-means and return each ``cluster`` with its ``size``, ``centre`` and the ``top_terms`` of its titles."""
    models = clustering.kmeans_sweep(articles, [k])
    titles = tokenizer.tokenize(clustering.with_cluster(articles, models, k), "title")
    term_counts = (
        titles.select("cluster", explode("tokens").alias("term"))
        .groupBy("cluster", "term")
        .count()
    )
    terms_by_cluster = (
        top_per_group(term_counts, ["cluster"], [desc("count"), "term"], num_terms)
        .groupBy("cluster")
        .agg(sort_array(collect_list(struct("rank", "term")))["term"].alias("terms"))
    )
    top_terms = coalesce("terms", array().cast("array<string>")).alias("top_terms")
    centroids = clustering.centre_table(articles.sparkSession, models)
    return centroids.join(terms_by_cluster, "cluster", "left").select(
        "cluster", "size", "centre", top_terms
    )


def cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clustering job for k from 2 to 19 and return every centroid with its cluster size and cost."""
    return store_clusters(
        _read_articles(spark, data_dir), new_run_dir(spark, "clusters")
    )


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload all 18 models, then return each article's cluster assignment for each model."""
    articles = _read_articles(spark, data_dir)
    return _predict_clusters(
        articles,
        _fit_and_reload(
            articles, DEFAULT_K_VALUES, new_run_dir(spark, "cluster-models")
        ),
        DEFAULT_K_VALUES,
    )


def elbow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost, cost reduction and gap below the elbow curve's chord for each k. Does not select a k."""
    models = clustering.kmeans_sweep(_read_articles(spark, data_dir))
    return clustering.elbow_table(clustering.centre_table(spark, models))


def baseline_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's cluster and squared distance to its centroid under the saved baseline model (k = 8)."""
    articles = _read_articles(spark, data_dir)
    models = _fit_and_reload(
        articles, [BASELINE_K], new_run_dir(spark, "cluster-models")
    )
    return clustering.with_cluster(articles, models, BASELINE_K).select(
        "_id", "cluster", "squared_distance"
    )


def assign_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign English publications to the stored articles' eight clusters. Each unused centroid also gets one row."""
    run_dir = new_run_dir(spark, "placements")
    cluster_models = clustering.kmeans_sweep(
        _read_articles(spark, data_dir), [BASELINE_K]
    )
    centroids = clustering.save_models(
        spark, cluster_models, f"{run_dir}/model"
    ).select("cluster", "centre")
    publications = ensure_parallelism(read_publications(spark, data_dir, *TEXT_FIELDS))
    text_models = read_tokenizer(spark, data_dir), read_word_model(spark, data_dir)
    assignments = assign_publications_to_clusters(
        publications, *text_models, f"{run_dir}/model", f"{run_dir}/placed"
    )
    empty_clusters = centroids.select("cluster").subtract(
        assignments.select("cluster").distinct()
    )
    with_centroids = assignments.unionByName(
        empty_clusters, allowMissingColumns=True
    ).join(broadcast(centroids), "cluster")
    return with_centroids.select("_id", "cluster", "centre", "squared_distance")


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight clusters, each with its size and ten most frequent title terms."""
    return describe_clusters(
        _read_articles(spark, data_dir), read_tokenizer(spark, data_dir)
    )


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance of each principal component of the article vectors."""
    return variance.pca_variance(
        filter_finite_vectors(read_table(spark, data_dir, "article_vectors"))
    )
