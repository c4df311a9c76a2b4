import pytest

from citeloom.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.corpora import write_tables
from tests.support import assert_matches_sql, assert_same_rows, load


def load_text_pairs(data_dir, table="documents", id_column="doc_id"):
    return [(row[id_column], row["text"]) for row in load(data_dir, table)]


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.token_id_files, brute_force.token_stream),
        (queries.suffix_array_dedup, brute_force.repeated_bytes),
        (queries.passage_dedup, brute_force.later_passages),
        (queries.simhash_groups, brute_force.simhash_groups),
    ],
)
def test_queries_match_brute_force(spark, sample_dir, query, definition):
    assert_same_rows(
        query(spark, sample_dir), list(definition(load_text_pairs(sample_dir)))
    )


def test_suffix_array_dedup_threshold_counts_bytes_not_words(spark, tmp_path):
    # Synthetic 80-word passages, repeated as spans of 399 and 400 bytes.
    short, long = (
        " ".join(f"{letter}{number:03}" for number in range(80)) for letter in "ab"
    )
    texts = [f"<{short}>", f"[{short}]", f"<{long}.>", f"[{long}.]", "stands alone"]
    result_df = queries.suffix_array_dedup(
        spark, write_tables(tmp_path, list(enumerate(texts)))
    )
    expected = [(0, 401, 0), (1, 401, 0), (2, 402, 400), (3, 402, 400), (4, 12, 0)]
    assert_same_rows(result_df.select("doc_id", "n_bytes", "n_removed"), expected)


def test_contamination_matches_brute_force(spark, sample_dir):
    expected = list(
        brute_force.contamination(
            load_text_pairs(sample_dir),
            load_text_pairs(sample_dir, "benchmark", "item_id"),
        )
    )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.passage_dedup, queries_sql.PASSAGE_DEDUP),
    ],
    ids=["contamination", "passages"],
)
def test_queries_match_reference_sql(spark, tiny_dir, query, sql):
    assert_matches_sql(query(spark, tiny_dir), sql, tiny_dir)


def test_packed_sequences_preserve_token_count_with_little_padding(spark, sample_dir):
    sequences = queries.packed_sequences(spark, sample_dir).drop("token_ids").collect()
    total_tokens = sum(
        map(len, brute_force.token_ids(text for _, text in load_text_pairs(sample_dir)))
    )
    assert sum(row.n_tokens for row in sequences) == total_tokens
    assert total_tokens / sum(row.capacity for row in sequences) > 0.99
