import pytest
from pyspark.errors import AnalysisException

from citeloom.llm import cli, token_files
from tests.llm.brute_force import generate_text, token_ids
from tests.llm.corpora import write_tables
from tests.support import assert_same_rows, load

# Synthetic test data, including the toxic example.
QUESTION = generate_text("question", 12)
SHARED = generate_text("shared", 8)
DOCUMENTS = [
    (1, f"{generate_text(1, 60)} {SHARED}"),
    (2, f"{generate_text(1, 60)} {SHARED}"),
    (3, "you stupid id1ot"),
    (4, f"{SHARED} {generate_text(4, 60)}"),
    (5, f"{generate_text(5, 60)} {QUESTION}"),
    (6, "rule" + "=" * 200),
]


def run(*args):
    cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(name, "--help")
    assert exc_info.value.code == 0 and name in capsys.readouterr().out


def test_end_to_end_from_raw_documents_to_token_ids(spark, tmp_path):
    write_tables(tmp_path, DOCUMENTS, benchmark=[(1, QUESTION)])
    run(
        "drop-toxic",
        tmp_path / "documents.parquet",
        tmp_path / "polite",
        "--threshold",
        0.6,
    )
    run("drop-near-duplicates", tmp_path / "polite", tmp_path / "unique")
    run("cut-passages", tmp_path / "unique", tmp_path / "cut", "--window-words", 8)
    run("cut-repeats", tmp_path / "cut", tmp_path / "plain", "--length", 100)
    run(
        "decontaminate",
        tmp_path / "plain",
        tmp_path / "benchmark.parquet",
        tmp_path / "clean",
    )
    run("write-ids", tmp_path / "clean", tmp_path / "ids")
    run("pack", tmp_path / "clean", tmp_path / "packed", "--capacities", 1000, 3000)

    expected = token_ids([DOCUMENTS[0][1], generate_text(4, 60), "rule"])
    tokens_df = token_files.read_token_files(spark, f"{tmp_path}/ids")
    assert_same_rows(tokens_df.select("doc_id", "ids"), list(zip([1, 4, 6], expected)))
    sequences_df = spark.read.parquet(f"{tmp_path}/packed")
    assert_same_rows(
        sequences_df.select("capacity", "n_tokens"), [(1000, sum(map(len, expected)))]
    )


def test_language_chat_and_neighbour_commands(spark, tiny_dir, tmp_path):
    run(
        "identify-languages",
        f"{tiny_dir}/pages.parquet",
        f"{tiny_dir}/documents.parquet",
        tmp_path / "pages.parquet",
    )
    run(
        "format-chats",
        f"{tiny_dir}/conversations.parquet",
        tmp_path / "conversations.parquet",
    )
    for table, key in (("pages", "page_id"), ("conversations", "conv_id")):
        assert {row[key] for row in load(tmp_path, table)} == {
            row[key] for row in load(tiny_dir, table)
        }
    run(
        "find-neighbours",
        f"{tiny_dir}/embeddings.parquet",
        tmp_path / "near",
        "--where",
        "vec_id = 7",
        "--k",
        2,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/near").select("query_id", "rank"),
        [(7, 1), (7, 2)],
    )


def test_existing_output_is_not_overwritten(spark, tmp_path):
    write_tables(tmp_path, DOCUMENTS)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("drop-toxic", tmp_path / "documents.parquet", tmp_path)
    assert len(load(tmp_path, "documents")) == len(DOCUMENTS)
