"""Resumable end-to-end pipeline from a raw dump to search results."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators import clustering, search
from citeloom.operators.clustering import BASELINE_K
from citeloom.operators.embedding import WordModel
from citeloom.operators.tokenizer import Tokenizer
from citeloom.plans.clusters import store_clusters
from citeloom.plans.search import write_hits
from citeloom.plans.text import TEXT_FIELDS, read_tokenizer, store_embedded_corpus
from citeloom.sources import dumps
from citeloom.sources.files import scan_parquet, sink_parquet
from citeloom.sources.paths import is_write_complete
from citeloom.sources.schemas import PUBLICATION, prune_schema
from citeloom.sources.tables import read_table
from citeloom.workspace import new_run_dir

STAGES = ("json_lines", "embedding", "clusters", "results")


def run_workflow(
    dump_fragments: DataFrame, requests: DataFrame, tokenizer: Tokenizer, run_dir: str
) -> DataFrame:
    """Convert a dump, embed and cluster its English records, run the search requests and return the hits.

    Each stage in ``STAGES`` writes to a subdirectory of ``run_dir`` named after it. Stages exchange data only through
    stored output, and a stage is skipped if its final output is already complete.
    """
    spark = requests.sparkSession
    jsonl_dir, embed_dir, clusters_dir, results_dir = (
        f"{run_dir}/{stage}" for stage in STAGES
    )

    dumps.write_json_lines(dump_fragments, jsonl_dir)

    if not is_write_complete(spark, f"{embed_dir}/corpus"):
        records = dumps.read_converted_dump(
            spark, jsonl_dir, prune_schema(PUBLICATION, ("_id", *TEXT_FIELDS))
        )
        store_embedded_corpus(records, tokenizer, embed_dir)
    corpus = scan_parquet(spark, f"{embed_dir}/corpus").select(
        "_id", "title", "features"
    )

    if not is_write_complete(spark, f"{clusters_dir}/costs"):
        store_clusters(corpus, clusters_dir, [BASELINE_K])

    if not is_write_complete(spark, f"{results_dir}/hits"):
        models = clustering.load_models(spark, f"{clusters_dir}/models")
        articles = clustering.with_cluster(corpus, models, BASELINE_K).drop(
            "squared_distance"
        )
        hits = search.semantic_search(
            requests,
            articles,
            tokenizer,
            WordModel.load(spark, f"{embed_dir}/word_model"),
        )
        return sink_parquet(
            write_hits(hits, results_dir, single_file=False)[0], f"{results_dir}/hits"
        )
    return scan_parquet(spark, f"{results_dir}/hits")


def dump_to_search_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow on the stored dump lines and search requests."""
    fragments = dumps.assemble_dump_fragments(read_table(spark, data_dir, "dump_lines"))
    requests = read_table(spark, data_dir, "search_requests")
    return run_workflow(
        fragments,
        requests,
        read_tokenizer(spark, data_dir),
        new_run_dir(spark, "workflow"),
    )
