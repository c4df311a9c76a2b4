import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeloom.llm import queries, toxicity
from citeloom.llm.lexicon_trie import NO_TERM, LexiconTrie, allowed_edits
from tests.llm.brute_force import generate_text
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LONG_DOCUMENT,
    EDGE_CASE_DOCUMENTS,
    NULL_AND_DUPLICATE_ID_ROWS,
    make_documents_df,
    write_tables,
)
from tests.support import assert_same_rows, load


def edit_distance(left, right):
    table = [[i + j for j in range(len(right) + 1)] for i in range(len(left) + 1)]
    for i in range(1, len(left) + 1):
        for j in range(1, len(right) + 1):
            costs = [
                table[i - 1][j] + 1,
                table[i][j - 1] + 1,
                table[i - 1][j - 1] + (left[i - 1] != right[j - 1]),
            ]
            if i > 1 and j > 1 and left[i - 2 : i] == right[j - 2 : j][::-1]:
                costs.append(table[i - 2][j - 2] + 1)
            table[i][j] = min(costs)
    return table[-1][-1]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.from_regex(r"[aé]{3,11}\*?", fullmatch=True), max_size=6, unique=True),
    st.lists(
        st.from_regex(r"[aé]{0,6}x?[aé]{0,6}(a{30})?", fullmatch=True), max_size=30
    ),
)
def test_lexicon_trie_matches_nearest_term(terms, words):
    for word, term_index, edits in zip(
        words, *LexiconTrie(terms).match(pa.array(words, pa.string()))
    ):
        distances = [
            (
                int(not word.startswith(t[:-1]))
                if t.endswith("*")
                else edit_distance(word, t)
            )
            for t in terms
        ]
        candidates = [
            (distance, index)
            for index, distance in enumerate(distances)
            if distance <= allowed_edits(terms[index])
        ]
        assert (
            (edits, term_index) == min(candidates)
            if candidates
            else term_index == NO_TERM
        )


def test_flags_misspelled_abuse_but_not_quotations(spark):
    # Synthetic insults used as test data.
    abusive = [
        "You are an idiot.",
        "you id!ot",
        "Shut up, m0ron!",
        "You are so STUIPD",
        '"Fine", you idiott, "go".',
    ]
    harmless = [
        'The sign read "you are an idiot" in red.',
        "The sign read “idiot” in red.",
        "Le panneau disait « idiot » en rouge.",
        "Someone called the referee an idiot.",
        "You are not stupid.",
        "You are kind.",
    ]
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, list(enumerate(abusive + harmless))),
        toxicity.build_lexicon_model(),
    )
    rows = sorted(scored_df.collect())
    assert [row.text for row in rows if row.score >= toxicity.THRESHOLD] == abusive
    assert [row.n_mentions for row in rows] == [0] * 5 + [1] * 5 + [0]


def test_quotes_and_context_cues_do_not_leak_across_documents(spark):
    # Synthetic test data.
    texts = [(1, "not «"), (2, "idiot"), (3, "» you"), (4, "fine"), (5, "idiot")]
    rows = sorted(
        toxicity.score_toxicity(
            make_documents_df(spark, texts).coalesce(1), toxicity.build_lexicon_model()
        ).collect()
    )
    assert rows[1][1:] == rows[4][1:]


def test_repeated_low_weight_term_is_not_flagged_as_toxic(spark):
    # Synthetic lexicon terms.
    model = toxicity.build_lexicon_model({"meh": 0.1, "grr": 0.95})
    texts = [(1, "meh " * 200), (2, "grr " * 200)]
    assert_same_rows(
        toxicity.drop_toxic(make_documents_df(spark, texts), model), texts[:1]
    )


def test_scores_edge_cases_and_detects_abuse_at_end_of_long_document(spark):
    # The appended insult is synthetic test data.
    documents = [
        *EDGE_CASE_DOCUMENTS,
        *NULL_AND_DUPLICATE_ID_ROWS,
        (99, LONG_DOCUMENT[1] + " you stupid idiot, you moron"),
    ]
    documents_df = make_documents_df(spark, documents, clashing=True)
    model = toxicity.build_lexicon_model()
    scores = [
        row.score for row in toxicity.score_toxicity(documents_df, model).collect()
    ]
    assert (
        len(scores) == len(documents)
        and len(set(scores)) == 2
        and 0 < min(scores) < 0.5 < max(scores) < 1
    )
    assert_same_rows(
        toxicity.drop_toxic(documents_df, model),
        [(*row, *CONFLICTING_COLUMNS) for row in documents[:-1]],
    )


def test_distinguishes_learned_term_from_similar_word_without_label_leakage(
    spark, tmp_path
):
    # "grumpel" is a synthetic insult; "crumpel" is a synthetic harmless word at edit distance 1.
    documents = [
        (
            doc_id,
            generate_text(doc_id, 30)
            + (" grumpel and grumpel" if doc_id % 4 == 0 else " and crumpel"),
        )
        for doc_id in range(120)
    ]
    labels = [
        (doc_id, int((doc_id % 4 == 0) != (zlib.crc32(str(doc_id).encode()) % 5 == 0)))
        for doc_id in range(120)
    ]
    unseen = [
        (200, "such a grumpl, a real grupmel"),
        (201, "crumpel and crumpel"),
        (202, None),
    ]
    data_dir = write_tables(
        tmp_path, documents + unseen, [*labels, *labels[:3], (None, 1), (201, None)]
    )
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows if row.predicted) == [
        *range(0, 120, 4),
        200,
    ]


def test_empty_input_returns_seed_lexicon_and_no_scores(spark):
    model = toxicity.fit_toxicity_model(
        make_documents_df(spark, []),
        spark.createDataFrame([], "doc_id long, toxic int"),
    )
    assert list(model.terms) == list(toxicity.SEED_TERMS)
    assert model.coefficients == pytest.approx(
        toxicity.build_lexicon_model().coefficients
    )
    assert toxicity.score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_held_out_f1_score_meets_threshold(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in load(sample_dir, "labels")}
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    misclassified = outcomes.count((1, 0)) + outcomes.count((0, 1))
    assert 2 * true_positives / (2 * true_positives + misclassified) >= 0.8
