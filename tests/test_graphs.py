import csv
import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from citeloom.operators import graph, pagerank
from citeloom.operators.graph import Graph
from citeloom.plans import graphs
from citeloom.sources.schemas import PUBLICATION
from citeloom.sources.tables import read_publications
from tests.support import assert_same_rows, byline, publications, rows, settings


def make_graph(spark, vertices, edges):
    return Graph(
        spark.createDataFrame([(vertex,) for vertex in vertices], "id string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )


def reference_pagerank(vertices, edges, iterations=20, reset_probability=0.15):
    out_degrees, ranks = Counter(src for src, _ in edges), dict.fromkeys(vertices, 1.0)
    for _ in range(iterations):
        previous_ranks, ranks = ranks, dict.fromkeys(vertices, reset_probability)
        for src, dst in edges:
            ranks[dst] += (
                (1 - reset_probability) * previous_ranks[src] / out_degrees[src]
            )
    return [
        (vertex, rank * len(ranks) / sum(ranks.values()))
        for vertex, rank in ranks.items()
    ]


def test_pagerank_matches_known_values_on_bipartite_graph(spark):
    papers = [f"p{i}" for i in range(18)]
    counts = ["93", "39", "12", "1", "17", "28"]
    edges = list(zip(papers, ["0"] * 11 + counts))
    ranks = dict(
        rows(
            pagerank.pagerank(make_graph(spark, [*papers, "0", *counts], edges)).select(
                "id", "pagerank"
            )
        )
    )
    expected = (
        6.558935361216732,
        1.1723700887198985,
        0.6337135614702155,
        0.6337135614702155,
    )
    assert (ranks["0"], ranks["93"], ranks["p0"], ranks["p17"]) == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize(
    ("iterations", "reset"), [(1, 0.15), (2, 0.3), (3, 0.15), (13, 0.15)]
)
def test_pagerank_handles_cycles_duplicate_edges_sinks_and_hubs(
    spark, monkeypatch, iterations, reset
):
    monkeypatch.setattr(pagerank, "MIN_LINKS_PER_PARTITION", 20)
    rng = random.Random(3)
    vertices = [f"v{i}" for i in range(60)]
    edges = [
        (rng.choice(vertices[:45]), rng.choice(vertices[5:58])) for _ in range(160)
    ]
    edges += [("v7", target) for target in vertices[5:58] * 2]
    actual = pagerank.pagerank(make_graph(spark, vertices, edges), reset, iterations)
    assert_same_rows(
        actual.select("id", "pagerank"),
        reference_pagerank(vertices, edges, iterations, reset),
    )


def test_influential_papers_match_generic_pagerank_on_citation_graph(
    spark, awkward_dir
):
    generic_ranks = pagerank.rank_by_influence(
        graph.citation_graph(read_publications(spark, awkward_dir))
    )
    expected = generic_ranks.select("id", "title", "in_degree", "pagerank")
    assert_same_rows(graphs.influential_papers(spark, awkward_dir), expected)


def test_coauthor_pagerank_matches_pairwise_reference_with_author_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(pagerank, "MIN_LINKS_PER_PARTITION", 20)
    rng = random.Random(4)
    authors = [f"a{i}" for i in range(30)]
    bylines = [["star", *rng.sample(authors, rng.randint(0, 3))] for _ in range(70)] + [
        authors,
        ["alone"],
    ]
    actual = pagerank.coauthor_pagerank(
        publications(spark, *({"authors": byline(*ids)} for ids in bylines)), max_iter=4
    )
    edges = [pair for ids in bylines for pair in permutations(ids, 2)]
    assert_same_rows(
        actual.select("id", "pagerank"),
        reference_pagerank([*authors, "star", "alone"], edges, 4),
    )


@pytest.mark.parametrize("long_byline", [2, 32])
def test_coauthor_pairs_are_independent_of_long_byline_threshold(spark, long_byline):
    bylines = ["abcdefg", "gfedcba", "abc", "aab", "z", ""]
    actual = graph.coauthor_pairs(
        publications(spark, *({"authors": byline(*ids)} for ids in bylines)),
        long_byline,
    )
    pair_counts = Counter(
        pair for ids in bylines for pair in combinations(sorted(set(ids)), 2)
    )
    assert_same_rows(
        actual, [(*pair, count, None, None) for pair, count in pair_counts.items()]
    )


@pytest.mark.parametrize(
    ("build", "vertices"),
    [
        (
            graph.authorship_graph,
            {"a": "author", "p0": "publication", "p1": "publication"},
        ),
        (graph.affiliation_graph, {"a": "author", "Lab": "organisation"}),
        (graph.domain_graph, {"a": "author", "Maths": "domain"}),
        (
            graph.citation_count_graph,
            {"p0": "publication", "p1": "publication", "3": "citation_count"},
        ),
        (
            graph.citation_graph,
            {"p0": "publication", "p1": "publication", "p2": "publication"},
        ),
    ],
)
def test_graphs_include_isolated_vertices(spark, build, vertices):
    records = publications(
        spark,
        {"authors": byline("a", "a")},
        {"authors": [{"org": "Lab"}], "fos": ["Maths"], "n_citation": "3"},
        {"authors": [], "fos": ["Unauthored"], "n_citation": "9"},
    )
    assert sorted(rows(build(records).vertices.select("id", "type"))) == sorted(
        vertices.items()
    )


def test_triplets_and_rankings_can_be_filtered_by_vertex(spark):
    records = publications(
        spark,
        {"authors": byline("a", "b"), "title": "Kept"},
        {"authors": byline("a"), "title": "Other"},
    )
    authorships = graph.authorship_graph(records)
    triplets = graph.find_triplets(authorships, "b.title = 'Kept' AND a.name = 'a'")
    assert rows(triplets.select("a.id", "e.author_rank", "b.id")) == [("a", 1, "p0")]
    assert rows(
        pagerank.rank_by_influence(authorships, "publication").select("title")
    ) == [("Kept",), ("Other",)]


def test_graph_job_writes_graphs_and_reports(spark, awkward_dir, tmp_path):
    graphs.store_graphs(read_publications(spark, awkward_dir), str(tmp_path))

    def read_output(subdir):
        return spark.read.parquet(str(tmp_path / subdir))

    for name in graph.GRAPH_ENDS:
        loaded = graphs.load_graph(spark, str(tmp_path), name)
        expected = getattr(graph, f"{name}_graph")(
            read_publications(spark, awkward_dir)
        )
        assert set(loaded.edges.columns) >= {"src", "dst", *PUBLICATION.names} - {
            "authors"
        }
        assert_same_rows(loaded.edges, expected.edges)
        assert_same_rows(loaded.vertices, expected.vertices)
    assert_same_rows(
        read_output("authorship/english_edges"),
        graphs.english_authorship_triplets(spark, awkward_dir),
    )
    assert_same_rows(
        read_output("authorship/top_authors"), graphs.top_authors(spark, awkward_dir)
    )
    assert_same_rows(
        read_output("authorship/pagerank"),
        graphs.authorship_pagerank(spark, awkward_dir),
    )
    assert_same_rows(
        read_output("citation_count/pagerank"),
        graphs.citation_count_pagerank(spark, awkward_dir),
    )


def test_citation_count_ranking_is_written_as_csv_with_header_in_descending_order(
    spark, awkward_dir, tmp_path
):
    with settings(
        spark,
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        },
    ):
        ranking = rows(graphs.citation_count_pagerank(spark, awkward_dir))
    files = sorted(tmp_path.rglob("*.csv"))
    written = [
        (row["id"], float(row["pagerank"]))
        for file in files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert written == ranking == sorted(ranking, key=lambda row: (-row[1], row[0]))
