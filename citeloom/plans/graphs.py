"""Build, query and rank the graphs of authors, publications, organisations and domains."""

from collections.abc import Callable
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from citeloom.operators import graph, pagerank
from citeloom.operators.graph import Graph
from citeloom.operators.relational import union_all, union_distinct
from citeloom.operators.scaling import ensure_parallelism
from citeloom.operators.warehouse import explode_authors
from citeloom.sources.files import scan_parquet, write_csv, sink_parquet
from citeloom.sources.tables import read_publications
from citeloom.workspace import new_run_dir, run_concurrently


def _rank_vertices(of: Graph) -> DataFrame:
    return pagerank.rank_by_influence(of).select("id", "pagerank")


def _english_triplets(authorships: Graph) -> DataFrame:
    return graph.find_triplets(authorships, col("e.lang") == "en").select(
        col("e.src").alias("a_id"),
        col("a.name").alias("a_name"),
        col("e.author_org").alias("edge_org"),
        col("e.dst").alias("b_id"),
        col("e.title").alias("b_title"),
    )


def store_graphs(publications: DataFrame, output_dir: str) -> DataFrame:
    """Write the four graphs and their reports under ``output_dir``, and return each graph's size.

    All four derive their edges from the same wide ``authorships`` table, so it is written only once. Each graph's
    directory holds its ``vertices`` and reports. Use :func:`load_graph` to read a graph back.
    """
    spark = publications.sparkSession
    authorships = sink_parquet(
        explode_authors(ensure_parallelism(publications)), f"{output_dir}/authorships"
    )
    graphs = {name: graph.build_graph(authorships, name) for name in graph.GRAPH_ENDS}
    write_tasks = [
        ("authorship", "pagerank", _rank_vertices),
        ("citation_count", "pagerank", _rank_vertices),
        ("authorship", "english_edges", _english_triplets),
        ("authorship", "top_authors", graph.top_authors),
        *((name, "vertices", attrgetter("vertices")) for name in graphs),
    ]

    def write_output(
        name: str, subdir: str, transform: Callable[[Graph], DataFrame]
    ) -> None:
        sink_parquet(transform(graphs[name]), f"{output_dir}/{name}/{subdir}")

    def get_graph_size(name: str) -> DataFrame:
        return graph.graph_size(load_graph(spark, output_dir, name)).select(
            lit(name).alias("graph"), "*"
        )

    run_concurrently(spark, [partial(write_output, *task) for task in write_tasks])
    return union_all(
        run_concurrently(spark, [partial(get_graph_size, name) for name in graphs])
    )


def load_graph(spark: SparkSession, graphs_dir: str, name: str) -> Graph:
    """Load a graph written by :func:`store_graphs`. Its edges include the publication columns."""
    edges = graph.build_graph(
        scan_parquet(spark, f"{graphs_dir}/authorships"), name
    ).edges
    return Graph(scan_parquet(spark, f"{graphs_dir}/{name}/vertices"), edges)


def build_publication_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the graphs, and return the vertex and edge counts of each."""
    return store_graphs(
        read_publications(spark, data_dir), new_run_dir(spark, "graphs")
    )


def _read_authorship_graph(spark: SparkSession, data_dir: str) -> Graph:
    fields = ("authors._id", "authors.name", "authors.org", "title", "lang")
    return graph.authorship_graph(read_publications(spark, data_dir, *fields))


def authorship_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from authors to their publications."""
    edges = _read_authorship_graph(spark, data_dir).edges
    return edges.select("src", "dst", "author_name", "author_org", "title", "lang")


def affiliation_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from authors to their affiliated organisations."""
    publications = read_publications(
        spark, data_dir, "authors._id", "authors.org", "year"
    )
    return graph.affiliation_graph(publications).edges.select(
        "src", "dst", "_id", "year"
    )


def domain_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from authors to the primary scientific domain of each of their publications."""
    publications = read_publications(spark, data_dir, "authors._id", "fos", "year")
    return graph.domain_graph(publications).edges.select("src", "dst", "_id", "year")


def citation_count_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from publications to their raw citation counts, one per authorship."""
    publications = read_publications(
        spark, data_dir, "authors._id", "authors.name", "n_citation", "title"
    )
    return graph.citation_count_graph(publications).edges.select(
        "src", "dst", "author_id", "author_name", "title"
    )


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign authors to connected components of co-authors, separating the main community from isolated teams."""
    return graph.collaboration_groups(
        read_publications(spark, data_dir, "authors._id").distinct()
    )


def citation_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citation edges between known publications, with the degrees of both endpoints."""
    return graph.citation_graph(
        read_publications(spark, data_dir, "references"), with_degrees=True
    ).edges


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all author, publication, organisation, domain and citation-count vertices, including isolated ones."""
    authorships = explode_authors(
        read_publications(
            spark, data_dir, "authors._id", "authors.org", "fos", "n_citation"
        )
    )
    return union_distinct(
        [graph.build_graph(authorships, name).vertices for name in graph.GRAPH_ENDS]
    )


def author_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's out-degree (number of authorships) in the authorship graph."""
    return graph.out_degrees(
        graph.authorship_graph(read_publications(spark, data_dir, "authors._id"))
    )


def english_authorship_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (author, edge, publication) triplets whose edge language is English."""
    return _english_triplets(_read_authorship_graph(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five authors by publication count."""
    return graph.top_authors(
        graph.authorship_graph(read_publications(spark, data_dir, "authors._id"))
    )


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each co-author pair with its joint paper count and first and last year of collaboration."""
    return graph.coauthor_pairs(
        read_publications(spark, data_dir, "authors._id", "year").distinct()
    )


def organisation_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authors by organisation and scientific domain."""
    return graph.organisation_domains(
        graph.affiliation_graph(
            read_publications(spark, data_dir, "authors._id", "authors.org")
        ),
        graph.domain_graph(read_publications(spark, data_dir, "authors._id", "fos")),
    )


def authorship_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank authors and publications by descending PageRank in the authorship graph."""
    return _rank_vertices(
        graph.authorship_graph(read_publications(spark, data_dir, "authors._id"))
    )


def citation_count_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publications and citation-count values by descending PageRank, and also write the ranking as CSV."""
    ranking = _rank_vertices(
        graph.citation_count_graph(
            read_publications(spark, data_dir, "authors._id", "n_citation")
        )
    )
    write_csv(
        ranking,
        new_run_dir(spark, "citation-count-ranking"),
        header=True,
        single_file=False,
    )
    return ranking


def influential_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank publications by descending PageRank in the citation graph built from their references."""
    ranks = pagerank.citation_pagerank(
        read_publications(spark, data_dir, "title", "references")
    )
    return ranks.orderBy(desc("pagerank"), "_id")


def influential_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum citation PageRank per author, splitting each publication's score equally among its co-authors."""
    ranks = pagerank.citation_pagerank(read_publications(spark, data_dir, "references"))
    return pagerank.compute_author_influence(
        read_publications(spark, data_dir, "authors._id"), ranks
    )


def coauthor_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's PageRank centrality in the co-authorship graph."""
    ranks = pagerank.coauthor_pagerank(
        read_publications(spark, data_dir, "authors._id")
    )
    return ranks.withColumnRenamed("id", "author_id")
