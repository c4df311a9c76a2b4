"""Tables maintained incrementally from the publication change feed.

A feed line is either a plain publication record or an envelope with ``line_id``, ``arrived_at``,
``changed_at`` and the record as ``payload``. Plain records use the file's modification time as both their arrival and
change time; ties are broken by file path, then by position within the file.

Each table has its own directory, which also holds the stream's ``checkpoint`` and a ``quarantine`` of rejected lines.
Versions are ordered by line metadata, never by micro-batch, and every batch is committed under its own label. The
result is therefore independent of batch boundaries, restarts and replays.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    convert_timezone,
    format_string,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from citeloom.functions.publications import citation_count, build_document_text
from citeloom.operators import impact, merge, warehouse
from citeloom.operators.embedding import WordModel
from citeloom.operators.relational import union_all
from citeloom.operators.scaling import latest_per_key
from citeloom.operators.tokenizer import Tokenizer
from citeloom.sources import paths
from citeloom.sources.feed import parse_records
from citeloom.sources.files import create_inline_table, sink_parquet
from citeloom.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable, init_table
from citeloom.sources.schemas import FEED_LINE, PUBLICATION
from citeloom.streaming.files import Landing, start_foreach_batch, stream_json
from citeloom.workspace import Scratch, cached

ARRIVAL_ORDER = ("arrived_at", "file_part", "line_id")
CHANGE_TIME_ORDER = ("changed_at", *ARRIVAL_ORDER)
MIN_BUCKETS = 8
PUBLICATIONS_PER_BUCKET = 100_000

_LINE_SCHEMA = (
    StructType(list(FEED_LINE)).add("file_part", "string").add("file", "string")
)


def extract_feed_lines(batch: DataFrame) -> DataFrame:
    """Normalize a batch of envelopes and plain records into feed lines with their source ``file``."""
    envelope = col("record")
    source = col("source")
    defaults = {
        "line_id": monotonically_increasing_id(),
        "arrived_at": convert_timezone(
            None, lit("UTC"), source["file_modification_time"]
        ),
        "file_part": format_string(
            "%s %020d", source["file_path"], source["file_block_start"]
        ),
        "payload": col("text"),
    }
    defaults["changed_at"] = defaults["arrived_at"]
    is_plain = envelope["line_id"].isNull() | envelope["arrived_at"].isNull()
    columns = [
        when(is_plain, defaults[name]).otherwise(envelope[name]).alias(name)
        for name in FEED_LINE.names
    ]
    file_part = when(is_plain, defaults["file_part"]).alias("file_part")
    return batch.select(*columns, file_part, source["file_path"].alias("file"))


def _bucket_count(publications: DataFrame) -> int:
    return max(MIN_BUCKETS, publications.count() // PUBLICATIONS_PER_BUCKET)


def _to_feed_records(
    publications: DataFrame, metadata_columns: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Add null feed metadata columns, so that any feed record takes precedence over the initial load."""
    return publications.withColumns(
        {name: lit(None).cast(_LINE_SCHEMA[name].dataType) for name in metadata_columns}
    )


def _deduplicate_by_arrival(records: DataFrame) -> DataFrame:
    return latest_per_key(
        records.filter(col("_id").isNotNull()).drop("changed_at"),
        ["_id"],
        ARRIVAL_ORDER,
    )


def _select_author_fields(*fields: str) -> Column:
    return arrays_zip(
        *(col(f"authors.{field}").alias(field) for field in fields)
    ).alias("authors")


class FeedTable(ABC):
    """Base class for tables that read the feed, quarantine invalid lines and apply each batch exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
    ) -> None:
        self.spark, self.folder = spark, base_dir
        self.table = KeyedTable(spark, f"{base_dir}/table", keys, order_by)

    @abstractmethod
    def initialize(self, publications: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""

    @abstractmethod
    def apply(self, records: DataFrame, label: str) -> None:
        """Merge one batch of parsed records into the table."""

    def fields(self) -> list[Column | str]:
        """Return the record fields that the table requires."""
        return PUBLICATION.names

    def rejects(self) -> Column:
        """Return the predicate that selects parsed lines to quarantine."""
        return col("record").isNull()

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self.table.read()

    def ingest(self, lines: DataFrame, label: str) -> None:
        """Ingest one batch of feed lines. Idempotent for a given ``label``."""
        quarantine_dir = f"{self.folder}/quarantine/{label}"
        is_rejected = col("rejected")
        lines = _to_feed_records(
            lines, [name for name in _LINE_SCHEMA.names if name not in lines.columns]
        )
        parsed = (
            parse_records(lines)
            .withColumn("rejected", self.rejects())
            .select("*", "record.*")
        )
        raw_text = when(is_rejected, col("payload")).alias("payload")
        with cached(
            parsed.select(
                *CHANGE_TIME_ORDER, *self.fields(), is_rejected, raw_text, "file"
            )
        ) as batch:
            if not paths.is_write_complete(self.spark, quarantine_dir):
                sink_parquet(
                    batch.filter(is_rejected).select(*FEED_LINE.names, "file"),
                    quarantine_dir,
                )
            if not self.table.has_merged(label):
                self.apply(
                    batch.filter(~is_rejected).drop("rejected", "payload", "file"),
                    label,
                )

    def start(self, landing: Landing) -> StreamingQuery:
        """Start or resume ingesting feed files from the landing zone."""

        def ingest(batch: DataFrame, label: str) -> None:
            self.ingest(extract_feed_lines(batch), label)

        return start_foreach_batch(
            stream_json(self.spark, landing, FEED_LINE),
            landing,
            f"{self.folder}/checkpoint",
            ingest,
        )

    def quarantined(self) -> DataFrame:
        """Read all quarantined lines, with their raw text as ``payload`` and their source ``file``."""
        markers = paths.glob(
            self.spark, f"{self.folder}/quarantine/*/{paths.SUCCESS_MARKER}"
        )
        batch_dirs = [marker.rpartition("/")[0] for marker in markers]
        return (
            self.spark.read.schema(_LINE_SCHEMA).parquet(*batch_dirs).drop("file_part")
        )


class CurrentPublications(FeedTable):
    """The latest version of every publication by arrival order, with all its fields.

    An upsert replaces the entire row. A record with a null key never matches and is inserted as a new row.
    """

    order_by = ARRIVAL_ORDER

    def __init__(
        self, spark: SparkSession, base_dir: str, keys: Sequence[str] = ("_id",)
    ) -> None:
        super().__init__(spark, base_dir, keys, self.order_by)

    def initialize(self, publications: DataFrame) -> None:
        snapshot = _to_feed_records(publications.distinct(), CHANGE_TIME_ORDER)
        self.table = init_table(
            snapshot, self.table.path, self.table.keys, self.order_by
        )

    def apply(self, records: DataFrame, label: str) -> None:
        self.table.merge(
            merge.get_latest_changes(records, self.table.keys, self.order_by), label
        )


class PublicationsByChangeTime(CurrentPublications):
    """Like :class:`CurrentPublications`, but ordered by source change time. Records without a key are quarantined."""

    order_by = CHANGE_TIME_ORDER

    def rejects(self) -> Column:
        return ~merge.has_key([f"record.{key}" for key in self.table.keys])


class PublicationHistory(FeedTable):
    """Every publication version with its validity period (SCD Type 2). Late-arriving changes are inserted in order."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir, ["_id", "version"])

    def initialize(self, publications: DataFrame) -> None:
        self.table.initialize(
            merge.init_history(_to_feed_records(publications.distinct())),
            _bucket_count(publications),
        )

    def apply(self, records: DataFrame, label: str) -> None:
        versions = merge.changes_to_versions(records, ["_id"], "changed_at")
        period = struct(*merge.PERIOD_COLUMNS)
        existing = self.table.lookup(versions.select("_id")).withColumn(
            "stored_period", period
        )
        history = merge.rebuild_history(existing, versions, ["_id"], ARRIVAL_ORDER)
        # Avoid rewriting unchanged versions, which make up most of a long history.
        self.table.merge(
            history.filter(~period.eqNullSafe(col("stored_period"))), label
        )


class AuthorshipFact(FeedTable):
    """One row per author of each publication's current version. Authors missing from a new version are deleted."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir, ["_id"], ARRIVAL_ORDER)

    def fields(self) -> list[Column | str]:
        return [
            "_id",
            _select_author_fields("_id", "name", "org"),
            "year",
            "n_citation",
        ]

    def initialize(self, publications: DataFrame) -> None:
        versions = _to_feed_records(publications.select(self.fields()).distinct())
        self.table.initialize(warehouse.explode_authors(versions))

    def apply(self, records: DataFrame, label: str) -> None:
        authorships = warehouse.explode_authors(
            _deduplicate_by_arrival(records), keep_authorless=True
        )
        self.table.merge(
            authorships.withColumn(TOMBSTONE_COLUMN, col("author_rank").isNull()), label
        )


class Dimensions(FeedTable):
    """The authors, keywords and fields of study seen so far, with ``first_arrival`` (null for the initial load)."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir, ["member", "dimension"])

    def fields(self) -> list[Column | str]:
        return [_select_author_fields("_id"), "keywords", "fos"]

    def initialize(self, publications: DataFrame) -> None:
        members = warehouse.dimension_members(publications).distinct()
        snapshot = members.withColumn("first_arrival", lit(None).cast("timestamp_ntz"))
        self.table.initialize(snapshot, _bucket_count(publications))

    def apply(self, records: DataFrame, label: str) -> None:
        keys = list(self.table.keys)
        incoming = (
            warehouse.dimension_members(records, "arrived_at")
            .groupBy(keys)
            .agg(F.min("arrived_at").alias("at"))
        )
        existing = self.table.lookup(incoming.select(keys)).withColumn(
            "stored", lit(True)
        )
        # Update an existing member only if an earlier arrival is processed out of order.
        upserts = incoming.join(existing, keys, "left").filter(
            col("stored").isNull() | (col("at") < col("first_arrival"))
        )
        self.table.merge(upserts.select(*keys, col("at").alias("first_arrival")), label)


class AuthorFigures(FeedTable):
    """Each author's counted papers, citations and h-index over the current versions of their publications.

    A narrow auxiliary table stores each publication's author ids and citation count, and each author's row stores a
    histogram of papers by citation count in ``tally``. Each batch looks up the changed publications and applies the
    deltas to their authors' histograms, so it never reads those authors' other papers.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        super().__init__(spark, base_dir, ["author_id"])
        self.papers = KeyedTable(spark, f"{base_dir}/papers", ["_id"], ARRIVAL_ORDER)

    def fields(self) -> list[Column | str]:
        return ["_id", _select_author_fields("_id"), "n_citation"]

    def initialize(self, publications: DataFrame) -> None:
        buckets = _bucket_count(publications)
        self.papers.initialize(
            _to_feed_records(publications.select(self.fields()).distinct()), buckets
        )
        self.table.initialize(
            self._figures(self._counted(self.papers.read(), 1)), buckets
        )

    def read(self) -> DataFrame:
        return super().read().drop("tally")

    def apply(self, records: DataFrame, label: str) -> None:
        with Scratch(self.spark, "author-figures") as scratch:
            versions = scratch.store(_deduplicate_by_arrival(records))
            old_papers = scratch.store(
                self.papers.lookup(versions.select("_id"), before=label)
            )
            self.papers.merge(versions, label)
            new_papers = merge.upsert(old_papers, versions, ["_id"], ARRIVAL_ORDER)
            deltas = scratch.store(
                self._counted(new_papers, 1).union(self._counted(old_papers, -1))
            )
            existing = self.table.lookup(deltas.select("author_id")).select(
                "author_id", inline("tally")
            )
            self.table.merge(self._figures(union_all([existing, deltas])), label)

    @staticmethod
    def _counted(publications: DataFrame, sign: int) -> DataFrame:
        citations = citation_count(col("n_citation")).alias("_count")
        paper_delta = lit(sign).alias("_papers")
        return (
            impact.papers_by_author_id(publications)
            .select("author_id", citations, paper_delta)
            .dropna()
        )

    @staticmethod
    def _figures(paper_counts: DataFrame) -> DataFrame:
        histogram = paper_counts.groupBy("author_id", "_count").agg(
            F.sum("_papers").alias("_papers")
        )
        metrics = impact.compute_metrics_from_frequencies(
            histogram, ["author_id"]
        ).drop("papers", "citations")
        return metrics.withColumn(TOMBSTONE_COLUMN, col("counted_papers") == 0)


class PublicationVectors(FeedTable):
    """Searchable embeddings of current English publications with at least one token, built with a saved word model."""

    def __init__(
        self, spark: SparkSession, base_dir: str, tokenizer: Tokenizer, model: WordModel
    ) -> None:
        super().__init__(spark, base_dir, ["_id"], ARRIVAL_ORDER)
        self.tokenizer, self.model = tokenizer, model

    def fields(self) -> list[Column | str]:
        return ["_id", "title", "abstract", "lang"]

    def initialize(self, publications: DataFrame | None = None) -> None:
        """Initialize the table from ``publications``, or as an empty table if omitted."""
        publications = (
            create_inline_table(self.spark, [], PUBLICATION)
            if publications is None
            else publications
        )
        self.table.initialize(
            self._embedded(_to_feed_records(publications.select(self.fields()))).filter(
                ~col(TOMBSTONE_COLUMN)
            )
        )

    def apply(self, records: DataFrame, label: str) -> None:
        self.table.merge(self._embedded(records), label)

    def _embedded(self, records: DataFrame) -> DataFrame:
        text = when(
            col("lang") == "en", build_document_text(col("title"), col("abstract"))
        )
        docs = _deduplicate_by_arrival(records).withColumn("text", text)
        vectors = self.model.embed(self.tokenizer.tokenize(docs, "text")).drop(
            "lang", "text", "tokens", "known_count"
        )
        return vectors.withColumn(TOMBSTONE_COLUMN, col("token_count") == 0)
