"""Apply the publication feed to stored tables as a single batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from citeloom.operators import merge
from citeloom.operators.scaling import ensure_parallelism
from citeloom.sources import feed
from citeloom.sources.files import sink_parquet
from citeloom.sources.tables import read_publications, read_table
from citeloom.streaming.publications import CurrentPublications
from citeloom.workspace import Scratch, new_run_dir

HISTORY_COLUMNS = (
    "_id",
    "version",
    "valid_from",
    "valid_to",
    "is_current",
    "title",
    "n_citation",
)


def merge_feed(
    publications: DataFrame, feed_lines: DataFrame, table_path: str, batch_name: str
) -> DataFrame:
    """Upsert feed lines into the keyed table at ``table_path``, and return its rows with an ``action`` column.

    The table is initialized from ``publications`` if it does not exist. An already merged ``batch_name`` is skipped.
    """
    target = CurrentPublications(publications.sparkSession, table_path)
    target.initialize(publications)
    target.ingest(feed_lines, batch_name)
    return target.table.read_with_actions(batch_name)


def store_history(
    publications: DataFrame, feed_lines: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite ``output_dir`` with the SCD Type 2 history of the initial load and the feed, keeping all columns."""
    with Scratch(publications.sparkSession, "feed-records") as scratch:
        updates = scratch.store(
            feed.select_accepted_records(feed.parse_records(feed_lines))
        )
        history = merge.init_history(publications.distinct())
        return sink_parquet(
            merge.scd2_merge(
                history, updates, ["_id"], "changed_at", ["arrived_at", "line_id"]
            ),
            output_dir,
        )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_publications(spark, data_dir), ensure_parallelism(
        read_table(spark, data_dir, "publication_feed")
    )


def upsert_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the entire feed into the publication table and mark each row as kept, updated or inserted."""
    merged_df = merge_feed(
        *_read_inputs(spark, data_dir), new_run_dir(spark, "publications"), "whole-feed"
    )
    return merged_df.select(
        "_id",
        "action",
        "title",
        "n_citation",
        array_size("keywords").alias("keyword_count"),
    )


def publication_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each publication with its validity interval."""
    return store_history(
        *_read_inputs(spark, data_dir), new_run_dir(spark, "history")
    ).select(*HISTORY_COLUMNS)
