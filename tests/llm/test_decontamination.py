import random

from citeloom.llm import queries
from citeloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.brute_force import generate_text
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    PASSAGE,
    NULL_AND_DUPLICATE_ID_ROWS,
    make_documents_df,
    write_tables,
)
from tests.support import assert_same_rows, physical_plan, settings

WORDS = PASSAGE.split()
# Synthetic test data.
BENCHMARK_ITEMS = [
    (9, ", ".join(WORDS[:30]).replace("a", "A")),
    (9, ", ".join(WORDS[:30])),
    (10, " ".join(WORDS[25:35])),
    (11, " ".join([*WORDS[60:69], "unlike", *WORDS[70:79]])),
    (12, "Two-WORDS!"),
    (13, "one"),
    (14, "di la"),
    (None, generate_text(13, 12)),
    (15, None),
    (16, "?!"),
]


def test_contamination_matches_brute_force_on_edge_cases(spark, tmp_path):
    documents = [*EDGE_CASE_DOCUMENTS, LONG_DOCUMENT, *NULL_AND_DUPLICATE_ID_ROWS]
    result_df = queries.benchmark_contamination(
        spark, write_tables(tmp_path, documents, benchmark=BENCHMARK_ITEMS)
    )
    assert_same_rows(
        result_df, list(brute_force.contamination(documents, BENCHMARK_ITEMS))
    )


def test_shared_ngrams_and_filter_false_positives_do_not_affect_results(spark):
    rng = random.Random(0)
    texts = [(i, " ".join(rng.choices("ab", k=rng.randint(8, 40)))) for i in range(50)]
    benchmark_df = spark.createDataFrame(texts[40:], "item_id long, text string")
    result_df = find_contamination(
        make_documents_df(spark, texts[:40]),
        benchmark_df,
        gram_words=3,
        max_filter_bits=1,
    )
    expected = [row[:4] for row in brute_force.contamination(texts[:40], texts[40:])]
    assert_same_rows(
        result_df.selectExpr("doc_id", "n_words", "n_hit", "size(items)"), expected
    )


def test_only_contaminated_rows_are_dropped(spark):
    documents = [*EDGE_CASE_DOCUMENTS, *NULL_AND_DUPLICATE_ID_ROWS]
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    clean_rows = [
        row
        for row, result in zip(
            documents, brute_force.contamination(documents, BENCHMARK_ITEMS)
        )
        if not result[-1]
    ]
    assert_same_rows(
        drop_contaminated(make_documents_df(spark, documents, True), benchmark_df),
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows],
    )


def test_dropping_a_few_documents_does_not_shuffle_the_corpus(spark):
    docs_df = make_documents_df(spark, [(1, PASSAGE), (2, "clean")])
    benchmark_df = make_documents_df(spark, BENCHMARK_ITEMS).toDF("item_id", "text")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clean_df = drop_contaminated(docs_df, benchmark_df)
        assert "Exchange hashpartitioning" not in physical_plan(clean_df)
        assert_same_rows(clean_df, [(2, "clean")])


def test_empty_inputs_produce_no_matches(spark):
    non_empty_df = make_documents_df(spark, [(1, "a b")])
    empty_df = make_documents_df(spark, [])
    assert_same_rows(
        find_contamination(non_empty_df, empty_df.toDF("item_id", "text")),
        [(1, 2, 0, [], [])],
    )
    assert (
        find_contamination(empty_df, non_empty_df.toDF("item_id", "text")).collect()
        == []
    )
