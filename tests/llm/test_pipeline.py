import corpus_pipeline
from citeloom.sources.tables import read_table
from tests.llm.brute_force import generate_text, token_ids
from tests.llm.corpora import PASSAGE, write_tables

# Synthetic test data, including the toxic example.
QUESTION = generate_text("question", 25)
DOCUMENTS = [
    (1, generate_text(1, 3000)),
    (2, generate_text(1, 3000) + " more"),
    (3, f"{generate_text(3, 20)} you stupid id1ot"),
    (4, f"{generate_text(4, 300)}\n{PASSAGE}"),
    (5, f"{PASSAGE}\n{generate_text(5, 300)}"),
    (6, f"{generate_text(6, 100)} {QUESTION}"),
    (7, " ".join(PASSAGE.split()[:40])),
    (8, None),
    (9, ""),
    (10, generate_text(10, 50)),
    (10, generate_text(10, 50)),
    (None, generate_text(11, 50)),
]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    sf_dir = write_tables(tmp_path, DOCUMENTS, benchmark=[(1, QUESTION)])
    docs_df, ids_by_stage = read_table(spark, sf_dir, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, sf_dir)
        assert result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs_df.collect()))
    assert ids_by_stage == [
        [0, 1, 2, 4, 5, 6, 7, 8, 9, 10, 10],
        [0, 1, 4, 5, 6, 7, 8, 10],
        [0, 1, 4, 5, 6, 8, 10],
        [0, 1, 4, 5, 8, 10],
    ]
    assert docs_df.filter("doc_id = 5").first()[1:3] == (
        generate_text(5, 300),
        len(generate_text(5, 300)),
    )

    sequences = corpus_pipeline.pack_sequences(spark, docs_df, sf_dir).collect()
    assert (
        sorted({doc_id or 0 for row in sequences for doc_id in row.doc_ids})
        == ids_by_stage[-1]
    )
    assert sum(row.n_tokens for row in sequences) == sum(
        map(len, token_ids(row.text for row in docs_df.collect()))
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).collect() == []
