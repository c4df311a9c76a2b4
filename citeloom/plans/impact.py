"""Reports on the citation impact of authors, venues and keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citeloom.operators import cleaning, impact
from citeloom.operators.warehouse import explode_authors
from citeloom.plans.curation import DOC_TYPE_FIELDS, read_valid_publications
from citeloom.sources.tables import read_publications


def author_h_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute citation counts and h-index per author name. Same-name authors are merged; spelling variants are not."""
    authorships = explode_authors(
        read_valid_publications(spark, data_dir, "n_citation")
    ).dropna(subset=["author_name"])
    return impact.compute_cited_group_metrics(authorships, "author_name").select(
        "author_name", "citations", "h_index"
    )


def h_index_by_author_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paper count, citations and h-index per author id, regardless of shared names or spelling variants."""
    publications = read_publications(
        spark, data_dir, "authors._id", "n_citation"
    ).distinct()
    return impact.compute_cited_group_metrics(
        impact.papers_by_author_id(publications), "author_id"
    ).drop("citations")


def venue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute paper count, citations and h-index per venue and document type."""
    publications = read_valid_publications(
        spark, data_dir, "venue._id", "n_citation", *DOC_TYPE_FIELDS
    )
    papers = cleaning.classify_doc_type(publications).withColumn(
        "venue_id", col("venue._id")
    )
    metrics = impact.compute_citation_metrics(
        papers.dropna(subset=["venue_id"]), ["venue_id", "doc_type"]
    )
    return metrics.select(
        "venue_id", "doc_type", "papers", "total_citations", "h_index"
    )


def top_keywords_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent keywords per field of study, with their paper and author counts."""
    publications = read_publications(spark, data_dir, "authors._id", "fos", "keywords")
    return impact.top_keywords_by_field(
        publications.filter(cleaning.has_author()).distinct()
    )
