"""Backfill streaming tables by replaying archived lines through their streaming queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, to_date

from citeloom.operators import classification
from citeloom.operators.flights import ROUTE_FEATURES
from citeloom.plans.flights import read_labelled_flights
from citeloom.plans.maintenance import HISTORY_COLUMNS
from citeloom.plans.text import read_tokenizer, read_word_model
from citeloom.sources.tables import read_publications, read_table
from citeloom.streaming import flights, publications
from citeloom.streaming.files import redeliver
from citeloom.workspace import new_run_dir, run_concurrently

# Backfills are cheapest with a few large micro-batches.
BACKFILL_BATCHES = 2


def backfill_table(
    table: publications.FeedTable,
    snapshot: DataFrame | None,
    archive: DataFrame,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Initialize ``table`` from a publication ``snapshot``, replay the archived feed into it, and return its rows."""
    replay = partial(
        redeliver,
        archive,
        new_run_dir(table.spark, "deliveries"),
        to_date("arrived_at"),
        batches,
    )
    landing_dir, _ = run_concurrently(
        table.spark, [replay, partial(table.initialize, snapshot)]
    )
    table.start(landing_dir).awaitTermination()
    return table.read()


def _rebuild_table(
    spark: SparkSession, data_dir: str, table_class: type[publications.FeedTable]
) -> DataFrame:
    table = table_class(spark, new_run_dir(spark, table_class.__name__))
    return backfill_table(
        table,
        read_publications(spark, data_dir),
        read_table(spark, data_dir, "publication_feed"),
    )


def warehouse_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all feed files into the publication table, keeping the latest version by arrival order."""
    rows = _rebuild_table(spark, data_dir, publications.CurrentPublications)
    author_count = array_size("authors._id").alias("author_count")
    return rows.select("_id", "title", "n_citation", "lang", author_count, "line_id")


def stream_upsert_by_change_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert publications by source change time, so late-arriving older changes never overwrite newer ones."""
    rows = _rebuild_table(spark, data_dir, publications.PublicationsByChangeTime)
    author_count = array_size("authors._id").alias("author_count")
    return rows.select(
        "_id", "title", "n_citation", author_count, "changed_at", "line_id"
    )


def stream_publication_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publication version history maintained by the stream."""
    return _rebuild_table(spark, data_dir, publications.PublicationHistory).select(
        *HISTORY_COLUMNS
    )


def stream_authorship_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authorship fact rows for each publication's current version."""
    rows = _rebuild_table(spark, data_dir, publications.AuthorshipFact)
    return rows.select("_id", "author_rank", "author_id", "author_name", "n_citation")


def stream_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every author, keyword and field of study with its first arrival time."""
    return _rebuild_table(spark, data_dir, publications.Dimensions)


def stream_h_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's metrics after applying all updates to citation counts and author lists."""
    return _rebuild_table(spark, data_dir, publications.AuthorFigures)


def stream_embed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return embeddings for feed publications whose latest version is in English and has at least one token."""
    models = read_tokenizer(spark, data_dir), read_word_model(spark, data_dir)
    table = publications.PublicationVectors(
        spark, new_run_dir(spark, "PublicationVectors"), *models
    )
    rows = backfill_table(table, None, read_table(spark, data_dir, "publication_feed"))
    return rows.select("_id", "line_id", "token_count", "features")


def stream_flight_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a logistic regression model on all flights, then use it to score the stream of flight lines."""
    run_dir = new_run_dir(spark, "flight-scores")
    labelled_flights = read_labelled_flights(spark, data_dir)

    def train_model() -> None:
        model = classification.fit_classifier(
            labelled_flights, ROUTE_FEATURES, "logistic_regression"
        )
        classification.save_model(model, f"{run_dir}/model")

    lines = read_table(spark, data_dir, "flight_lines")
    replay = partial(
        redeliver, lines, f"{run_dir}/deliveries", col("file_name"), BACKFILL_BATCHES
    )
    landing_dir, _ = run_concurrently(spark, [replay, train_model])
    flights.start_scoring(
        spark, landing_dir, f"{run_dir}/model", run_dir
    ).awaitTermination()
    return flights.read_scores(spark, run_dir)
