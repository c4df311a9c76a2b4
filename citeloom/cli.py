"""Command-line interface. Each command is a function whose parameters define its arguments and docstring its help.

A publications path is read as Parquet if it ends in ``.parquet``, and as JSON Lines otherwise.
"""

import importlib
import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from citeloom.command_line import Program
from citeloom.operators import cleaning, relational
from citeloom.operators.clustering import BASELINE_K
from citeloom.operators.embedding import WordModel
from citeloom.operators.flights import ALL_FEATURES
from citeloom.operators.search import with_list_features
from citeloom.operators.skipgram import SkipGram
from citeloom.operators.tokenizer import Tokenizer
from citeloom.plans import (
    clusters,
    curation,
    exploration,
    flight_models,
    graphs,
    text,
    warehouse,
    workflow,
)
from citeloom.plans.search import search_corpus, search_with_index
from citeloom.sources import dumps, feed, remote
from citeloom.sources.files import scan_parquet, sink_parquet
from citeloom.sources.tables import scan_publications
from citeloom.streaming import publications as streamed
from citeloom.streaming.files import Landing
from citeloom.streaming.flights import start_scoring

_PROGRAM = Program("citeloom", "Spark jobs for publications and flights.")
COMMANDS = _PROGRAM.commands
command = _PROGRAM.command
main = _PROGRAM.main

STREAMING_TABLES = {
    "history": streamed.PublicationHistory,
    "authorships": streamed.AuthorshipFact,
    "dimensions": streamed.Dimensions,
    "h-index": streamed.AuthorFigures,
}


@command
def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Run a query, such as impact.venue_impact, on a data directory, and write the result if an output is given."""
    module_name, _, function_name = name.rpartition(".")
    result_df = getattr(
        importlib.import_module(f"citeloom.plans.{module_name}"), function_name
    )(spark, data_dir)
    return sink_parquet(result_df, output) if output else result_df


@command
def convert_dump(
    spark: SparkSession,
    dump_files: list[str],
    output: str,
    *,
    records_per_file: int = dumps.RECORDS_PER_FILE,
) -> None:
    """Repair database dumps and split them into JSON Lines files."""
    dumps.rechunk_json_array(spark, dump_files, output, records_per_file)


@command
def infer_schema(spark: SparkSession, json_lines: list[str], output: str) -> DataFrame:
    """Infer the nested schema of JSON Lines files and report how often each field is populated."""
    return sink_parquet(
        feed.infer_json_schema(feed.scan_lines(spark, json_lines)), output
    )


@command
def load_feed(spark: SparkSession, json_lines: list[str], output: str) -> DataFrame:
    """Load valid publications from JSON Lines into Parquet, and quarantine the remaining lines."""
    return (
        feed.load_feed(feed.scan_lines(spark, json_lines), output)
        .groupBy("status")
        .count()
    )


@command
def profile(spark: SparkSession, publications: str) -> DataFrame:
    """Show the publication schema, five sample records, and statistics for each string column."""
    report = exploration.profile(scan_publications(spark, publications))
    print(report.schema)
    report.records.show()
    return report.columns


@command
def preview(spark: SparkSession, publications: str, *, records: int = 5) -> None:
    """Show the first publications ordered by id, with all fields untruncated."""
    relational.preview(scan_publications(spark, publications), records, ["_id"]).show(
        records, False, vertical=True
    )


@command
def clean(spark: SparkSession, publications: str, output: str) -> None:
    """Write the publications that pass every cleaning rule, keeping all fields."""
    sink_parquet(
        cleaning.clean_publications(scan_publications(spark, publications)), output
    )


@command
def fetch_lookups(
    spark: SparkSession,
    publications: str,
    services_file: str,
    title_searches: str,
    lookup_responses: str,
) -> DataFrame:
    """Fetch missing enrichment responses from the services in a JSON config, and append them to the stored ones."""
    services = remote.Services(**json.loads(Path(services_file).read_text()))
    calls = curation.fetch_lookups(
        scan_publications(spark, publications),
        services,
        title_searches,
        lookup_responses,
    )
    return calls.groupBy("kind", "http_status").count()


@command
def curate(
    spark: SparkSession,
    publications: str,
    title_searches: str,
    lookup_responses: str,
    output: str,
) -> None:
    """Clean publications, fill in venue names, and write authorships with each author's h-index."""
    lookup_dfs = scan_parquet(spark, title_searches), scan_parquet(
        spark, lookup_responses
    )
    sink_parquet(
        curation.curate(scan_publications(spark, publications), *lookup_dfs), output
    )


@command
def load_warehouse(spark: SparkSession, publications: str, output: str) -> None:
    """Write the authorship fact table and the author, keyword and field-of-study tables; quarantine bad JSON lines."""
    if publications.rstrip("/").endswith(".parquet"):
        warehouse.load_warehouse(scan_publications(spark, publications), output)
    else:
        load_raw(spark, output, json_lines=[publications])


@command
def load_raw(
    spark: SparkSession,
    output: str,
    *,
    dump_files: list[str] = (),
    json_lines: list[str] = (),
) -> DataFrame:
    """Load the warehouse directly from dumps and JSON Lines files, and show what was quarantined."""
    fragments = dumps.read_dump_fragments(spark, dump_files)
    lines = feed.scan_lines(spark, json_lines)
    return warehouse.load_raw_input(fragments, lines, output)[1]


@command
def build_graphs(spark: SparkSession, publications: str, output: str) -> DataFrame:
    """Write the authorship, affiliation, domain and citation-count graphs with their rankings."""
    return graphs.store_graphs(scan_publications(spark, publications), output)


@command
def stream_upsert(
    spark: SparkSession,
    publications: str,
    source: str,
    table: str,
    *,
    keys: list[str] = ("_id",),
    by_change_time: bool = False,
    poll_every: str = "",
) -> None:
    """Initialize a keyed table from publications if it does not exist, then upsert JSON files from a landing zone."""
    table_cls = (
        streamed.PublicationsByChangeTime
        if by_change_time
        else streamed.CurrentPublications
    )
    _run_streaming_table(
        table_cls(spark, table, keys),
        scan_publications(spark, publications),
        source,
        poll_every,
    )


@command
def stream_derived(
    spark: SparkSession,
    kind: str,
    publications: str,
    source: str,
    table: str,
    *,
    poll_every: str = "",
) -> None:
    """Incrementally update a derived table from the feed: history, authorships, dimensions or h-index."""
    if kind not in STREAMING_TABLES:
        raise SystemExit(f"The kind must be one of: {', '.join(STREAMING_TABLES)}")
    _run_streaming_table(
        STREAMING_TABLES[kind](spark, table),
        scan_publications(spark, publications),
        source,
        poll_every,
    )


@command
def stream_vectors(
    spark: SparkSession,
    lexicon: str,
    word_model: str,
    source: str,
    table: str,
    *,
    poll_every: str = "",
) -> None:
    """Embed the feed's English publications as they arrive, and incrementally update a vector table."""
    models = Tokenizer(scan_parquet(spark, lexicon)), WordModel.load(spark, word_model)
    _run_streaming_table(
        streamed.PublicationVectors(spark, table, *models), None, source, poll_every
    )


def _run_streaming_table(
    table: streamed.FeedTable,
    initial_df: DataFrame | None,
    source: str,
    poll_every: str,
) -> None:
    table.initialize(initial_df)
    table.start(Landing(source, poll_every=poll_every)).awaitTermination()


@command
def embed_corpus(
    spark: SparkSession,
    publications: str,
    lexicon: str,
    output: str,
    *,
    lang: str = "en",
    training_partitions: int = SkipGram.partitions,
) -> None:
    """Tokenize publications, train word vectors, and save the model and the embedded corpus."""
    tokenizer = Tokenizer(scan_parquet(spark, lexicon))
    skipgram = SkipGram(partitions=training_partitions)
    text.store_embedded_corpus(
        scan_publications(spark, publications), tokenizer, output, lang, skipgram
    )


@command
def cluster(
    spark: SparkSession, corpus: str, output: str, *, min_k: int = 2, max_k: int = 19
) -> DataFrame:
    """Fit k-means to a stored vector table for each k; save models and assignments, and show the costs."""
    clusters.store_clusters(
        clusters.filter_finite_vectors(scan_parquet(spark, corpus)),
        output,
        range(min_k, max_k + 1),
    )
    return scan_parquet(spark, f"{output}/costs")


@command
def assign(
    spark: SparkSession,
    publications: str,
    lexicon: str,
    word_model: str,
    model: str,
    output: str,
    *,
    k: int = BASELINE_K,
) -> DataFrame:
    """Assign publications to clusters using a saved citeloom or MLlib k-means model, without refitting."""
    models = Tokenizer(scan_parquet(spark, lexicon)), WordModel.load(spark, word_model)
    return clusters.assign_publications_to_clusters(
        scan_publications(spark, publications), *models, model, output, k
    )


@command
def search(
    spark: SparkSession,
    corpus: str,
    typed_text: str,
    top_n: int,
    word_model: str,
    lexicon: str,
    output: str,
) -> DataFrame:
    """Find the articles in a stored corpus most similar to a query, and write them as CSV to a new directory."""
    hits, results_dir = search_corpus(
        spark, corpus, typed_text, top_n, word_model, lexicon, output
    )
    print(results_dir)
    return hits


@command
def search_indexed(
    spark: SparkSession,
    corpus: str,
    requests: str,
    index: str,
    word_model: str,
    lexicon: str,
    output: str,
) -> DataFrame:
    """Run approximate search for a table of requests using a corpus index, which is built on first use."""
    models = Tokenizer(scan_parquet(spark, lexicon)), WordModel.load(spark, word_model)
    articles = with_list_features(scan_parquet(spark, corpus))
    return sink_parquet(
        search_with_index(scan_parquet(spark, requests), articles, index, *models),
        output,
    )


@command
def dump_to_search(
    spark: SparkSession, dump_files: list[str], lexicon: str, requests: str, output: str
) -> DataFrame:
    """Run the pipeline from raw dumps to search results; a rerun resumes after the last completed stage."""
    fragments = dumps.read_dump_fragments(spark, dump_files)
    tokenizer = Tokenizer(scan_parquet(spark, lexicon))
    return workflow.run_workflow(
        fragments, scan_parquet(spark, requests), tokenizer, output
    )


@command
def train_flights(
    spark: SparkSession,
    csv_files: list[str],
    models: str,
    *,
    features: list[str] = ALL_FEATURES,
) -> DataFrame:
    """Report on flights, then train, save and evaluate the four cancellation classifiers."""
    return flight_models.train_models(
        flight_models.scan_flight_files(spark, csv_files), models, features
    )


@command
def evaluate_flights(
    spark: SparkSession, csv_files: list[str], models: str
) -> DataFrame:
    """Evaluate the saved classifiers on the flights held out from training."""
    return flight_models.evaluate_models(
        flight_models.scan_flight_files(spark, csv_files), models
    )


@command
def score_flights(
    spark: SparkSession, model: str, source: str, output: str, *, poll_every: str = ""
) -> None:
    """Score flight records from a landing zone with a saved model trained on carrier, origin and destination."""
    start_scoring(
        spark, Landing(source, poll_every=poll_every), model, output
    ).awaitTermination()
