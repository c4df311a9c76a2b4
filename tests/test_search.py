import csv
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from citeloom.functions.vectors import UNDEFINED_COSINE, cosine_similarity
from citeloom.operators import clustering, search, vector_index
from citeloom.operators.embedding import WordModel
from citeloom.operators.vector_index import VectorIndex
from citeloom.plans import search as searches
from citeloom.plans import workflow
from citeloom.plans.text import read_tokenizer, read_word_model
from citeloom.sources import dumps
from citeloom.sources.files import create_inline_table, sink_parquet
from citeloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    column,
    load_distinct_records,
    physical_plan,
    rows,
)


def directions(pairs):
    vectors = {key: np.array(values, float) for key, values in pairs}
    return {
        key: v / np.linalg.norm(v)
        for key, v in vectors.items()
        if len(v) == 100 and np.isfinite(v).all() and v.any()
    }


def load_article_unit_vectors(data_dir):
    return directions(
        (article["_id"], article["features"])
        for article in load_distinct_records(data_dir, "article_vectors")
    )


def embedded_requests(spark, data_dir):
    requests_df = read_table(spark, data_dir, "search_requests")
    return search.embed_requests(
        requests_df, read_tokenizer(spark, data_dir), read_word_model(spark, data_dir)
    )


def recall(results, query_vectors, limits, article_vectors):
    """Return tie-aware recall@k against exact search, validating ranks, ordering and cosine scores."""
    hits_by_query = defaultdict(list)
    num_relevant = 0
    num_expected = 0
    for query_id, *hit in sorted(results):
        hits_by_query[query_id].append(hit)
    assert set(hits_by_query) <= set(query_vectors)
    for query_id, query_vector in query_vectors.items():
        exact_scores = {
            key: query_vector @ vector
            for key, vector in article_vectors.items()
            if key != query_id
        }
        hits, limit = hits_by_query[query_id], min(limits[query_id], len(exact_scores))
        assert [rank for rank, *_ in hits] == list(
            range(1, len({key for _, key, _ in hits}) + 1)
        ) and len(hits) <= limit
        assert hits == sorted(hits, key=lambda hit: (-hit[2], hit[1]))
        assert all(abs(cosine - exact_scores[key]) < 1e-9 for _, key, cosine in hits)
        num_relevant += sum(
            cosine >= sorted(exact_scores.values())[-limit] - 1e-6
            for *_, cosine in hits
        )
        num_expected += limit
    return num_relevant / num_expected


def test_cosine_similarity_edge_cases(spark):
    vectors = [
        [2.0, 0.0],
        [0.0, 3.0],
        [-1.0, 0.0],
        [0.0, 0.0],
        [float("nan"), 1.0],
        [1.0],
        [None, 1.0],
        None,
    ]
    df = create_inline_table(
        spark, [(vector,) for vector in vectors], "other array<double>"
    )
    actual_df = df.select(
        cosine_similarity(lit([1.0, 0.0]), col("other")).alias("cosine")
    )
    assert column(actual_df, "cosine") == [1, 0, -1, *[UNDEFINED_COSINE] * 5]


def test_exact_search_is_independent_of_partitioning_and_size_limits(
    spark, data_dir, monkeypatch
):
    requests_df = embedded_requests(spark, data_dir)
    articles_df = read_table(spark, data_dir, "article_vectors")
    expected = rows(search.nearest_articles(requests_df, articles_df))
    assert_same_rows(
        search.nearest_articles(requests_df, articles_df.repartition(5)), expected
    )
    monkeypatch.setattr(search, "MAX_ARTICLES_PER_TASK", 40)
    assert_same_rows(
        search.nearest_articles(requests_df, articles_df, max_requests=4), expected
    )


def test_related_article_search_has_high_recall(spark, data_dir):
    article_vectors = load_article_unit_vectors(data_dir)
    results = rows(searches.approx_related_articles(spark, data_dir))
    assert (
        recall(
            results, article_vectors, dict.fromkeys(article_vectors, 5), article_vectors
        )
        >= 0.95
    )


def test_index_maintains_recall_on_unclustered_vectors(spark, tmp_path):
    vectors = np.random.default_rng(6).normal(size=(900, 100))
    vectors[::3] = vectors[0]
    pairs = [(f"v{i:03}", values) for i, values in enumerate(vectors.tolist())]
    results_df = vector_index.related_articles(
        create_inline_table(spark, pairs, "_id string, features array<double>"),
        str(tmp_path),
    )
    article_vectors = directions(pairs)
    assert (
        recall(
            rows(results_df),
            article_vectors,
            dict.fromkeys(article_vectors, 5),
            article_vectors,
        )
        >= 0.95
    )


def test_indexed_search_has_high_recall(spark, data_dir):
    requests = rows(embedded_requests(spark, data_dir))
    query_vectors = directions((key, vector) for key, _, vector in requests)
    limits = {key: n for key, n, _ in requests}
    results = rows(searches.approx_search_articles(spark, data_dir))
    assert (
        recall(results, query_vectors, limits, load_article_unit_vectors(data_dir))
        >= 0.9
    )


def test_saved_index_is_reused_and_tiling_preserves_results(
    spark, sample_dir, tmp_path
):
    requests_df, articles_df = (
        read_table(spark, sample_dir, name)
        for name in ("search_requests", "article_vectors")
    )
    models = read_tokenizer(spark, sample_dir), read_word_model(spark, sample_dir)
    expected = rows(
        searches.search_with_index(
            requests_df, articles_df, str(tmp_path), *models
        ).drop("_id")
    )
    part_files, (index_dir,) = set(tmp_path.rglob("part-*")), tmp_path.iterdir()
    assert_same_rows(
        searches.search_with_index(
            requests_df, articles_df, str(tmp_path), *models
        ).drop("_id"),
        expected,
    )
    assert set(tmp_path.rglob("part-*")) == part_files
    assert searches.search_with_index(
        requests_df, articles_df.limit(0), str(tmp_path), *models
    ).isEmpty()
    tiled_df = VectorIndex.open(spark, str(index_dir)).search(
        embedded_requests(spark, sample_dir), searches.TYPED_SEARCH_EFFORT, tile=9
    )
    assert_same_rows(tiled_df.drop("_id"), expected)


def test_corpus_version_changes_when_vectors_change(spark, tmp_path):
    def write_corpus(value):
        corpus_df = create_inline_table(
            spark, [("a", [value])], "_id string, features array<double>"
        )
        return sink_parquet(corpus_df, f"{tmp_path}/v")

    assert searches.corpus_version(write_corpus(1.0)) != searches.corpus_version(
        write_corpus(2.0)
    )


def make_clustered_articles(spark, count):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(count // 50, 100)).repeat(50, axis=0) + 0.3 * rng.normal(
        size=(count, 100)
    )
    pairs = [(f"v{i:05}", values) for i, values in enumerate(vectors.tolist())]
    return (
        vector_index.searchable(
            create_inline_table(spark, pairs, "_id string, features array<double>")
        ),
        vectors,
    )


def measure_index_recall(index, spark, vectors, top_n):
    request_rows = [(n, top_n, vectors[n].tolist()) for n in range(0, 1000, 100)]
    requests_df = create_inline_table(spark, request_rows, search.REQUEST_VECTORS)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    results = index.search(requests_df).collect()
    thresholds = {
        n: np.sort(unit_vectors @ unit_vectors[n])[-top_n] for n in range(0, 1000, 100)
    }
    return sum(row.cosim >= thresholds[row.request_id] - 1e-6 for row in results) / (
        top_n * len(thresholds)
    )


def test_index_maintains_recall_for_large_top_n(spark, tmp_path):
    articles_df, vectors = make_clustered_articles(spark, 8000)
    index = VectorIndex.build(articles_df, str(tmp_path), neighbours=5)
    assert index.probes < index.cell_count / 4
    assert (
        min(measure_index_recall(index, spark, vectors, top_n) for top_n in (500, 5000))
        >= 0.8
    )


def test_two_level_index_bounds_mean_cell_size(spark, tmp_path):
    articles_df, vectors = make_clustered_articles(spark, 3000)
    VectorIndex.build(
        articles_df, str(tmp_path), neighbours=5, rows_per_cell=10, max_broadcast=40
    )
    index = VectorIndex.open(spark, str(tmp_path))
    assert isinstance(index.centres, VectorIndex) and len(index.centres.centres) <= 40
    assert sum(sizes := column(index.sizes, "size")) == 3000 and np.mean(sizes) < 13
    assert measure_index_recall(index, spark, vectors, 6) >= 0.9


def test_search_with_many_requests_does_not_shuffle_article_text(
    spark, awkward_dir, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        search, "materialize", lambda df, _: plans.append(physical_plan(df)) or df
    )
    requests_df = embedded_requests(spark, awkward_dir)
    articles_df = read_table(spark, awkward_dir, "article_vectors")
    search.nearest_articles(requests_df, articles_df, max_requests=2)
    downstream_plan = plans[0].partition("sha2(")[0]
    assert (
        "RoundRobinPartitioning" in downstream_plan
        or "SinglePartition" in downstream_plan
    )
    assert "abstract" not in downstream_plan


def test_each_search_writes_one_csv_file_to_new_directory(spark, awkward_dir, tmp_path):
    corpus_path, model_path, lexicon_path = (
        f"{awkward_dir}/{name}.parquet"
        for name in ("article_vectors", "word_vectors", "lexicon")
    )
    for _ in range(2):
        searches.search_corpus(
            spark, corpus_path, "Graphs!", 3, model_path, lexicon_path, str(tmp_path)
        )
    files = list(tmp_path.glob("*/*.csv"))
    assert len(files) == len({file.parent for file in files}) == 2
    hits = list(csv.reader(files[0].read_text().splitlines()))
    assert [(hit[1], hit[2]) for hit in hits] == [
        ("1", "v07"),
        ("2", "v08"),
        ("3", "v08"),
    ]
    assert float(hits[0][-1]) == pytest.approx(1)


def test_workflow_resumes_after_failure_and_matches_saved_models(
    spark, data_dir, tmp_path, monkeypatch
):
    fragments_df = dumps.assemble_dump_fragments(
        read_table(spark, data_dir, "dump_lines")
    )
    requests_df = read_table(spark, data_dir, "search_requests")
    tokenizer = read_tokenizer(spark, data_dir)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(workflow, "store_clusters", raise_interrupted)
        workflow.run_workflow(fragments_df, requests_df, tokenizer, str(tmp_path))
    files_before_resume = set(tmp_path.rglob("part-*"))
    hits = sorted(
        rows(workflow.run_workflow(fragments_df, requests_df, tokenizer, str(tmp_path)))
    )
    assert files_before_resume < set(tmp_path.rglob("part-*"))
    assert_same_rows(
        workflow.run_workflow(fragments_df, requests_df, tokenizer, str(tmp_path)), hits
    )
    assert len(list(tmp_path.glob("results/*/*.csv"))) == 1

    corpus = spark.read.parquet(str(tmp_path / "embedding/corpus")).collect()
    centroids = clustering.load_models(spark, str(tmp_path / "clusters/models"))[
        8
    ].centres
    model = WordModel.load(spark, str(tmp_path / "embedding/word_model"))
    expected = []
    article_vectors = directions(enumerate(article.features for article in corpus))
    for request_id, top_n, features in rows(
        search.embed_requests(requests_df, tokenizer, model)
    ):
        query_vector = directions([(request_id, features)]).get(request_id)
        scores = (
            {}
            if query_vector is None
            else {
                i: float(query_vector @ vector) for i, vector in article_vectors.items()
            }
        )
        ranked_indices = sorted(
            range(len(corpus)),
            key=lambda n: (-scores.get(n, UNDEFINED_COSINE), corpus[n]["_id"]),
        )
        for rank, n in enumerate(ranked_indices[:top_n], 1):
            cluster = int(((centroids - corpus[n].features) ** 2).sum(axis=1).argmin())
            expected.append(
                (
                    request_id,
                    rank,
                    corpus[n]["_id"],
                    corpus[n].title,
                    cluster,
                    scores.get(n, UNDEFINED_COSINE),
                )
            )
    assert_same_rows(hits, expected)
