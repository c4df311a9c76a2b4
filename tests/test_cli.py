import json

import pytest
from pyspark.sql.functions import to_date

from citeloom import cli
from citeloom.plans import streams
from citeloom.sources.schemas import PUBLICATION
from citeloom.sources.tables import read_table
from citeloom.streaming.files import redeliver
from citeloom.streaming.publications import CurrentPublications
from tests.support import assert_same_rows, load


def run(*arguments):
    cli.main([str(argument) for argument in arguments])


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(name, "--help")
    assert exc_info.value.code == 0 and name in capsys.readouterr().out


def test_dump_to_search_end_to_end(spark, tiny_dir, tmp_path, capsys):
    records = load(tiny_dir, "publications")
    lexicon_path = f"{tiny_dir}/lexicon.parquet"
    (tmp_path / "dump.json").write_text(
        "[\n" + ",\n".join(json.dumps(record, indent=2) for record in records) + "\n]"
    )
    expected = next(
        record
        for record in records
        if record["lang"] == "en" and record["title"] and record["abstract"]
    )
    query_text = f"{expected['title']} {expected['abstract']}"

    run(
        "convert-dump",
        tmp_path / "dump.json",
        tmp_path / "lines",
        "--records-per-file",
        40,
    )
    run("embed-corpus", tmp_path / "lines/status=accepted", lexicon_path, tmp_path)
    run("cluster", tmp_path / "corpus", tmp_path / "clusters", "--max-k", 3)
    run(
        "search",
        tmp_path / "corpus",
        query_text,
        1,
        tmp_path / "word_model",
        lexicon_path,
        tmp_path / "hits",
    )

    assert "chord_gap" in capsys.readouterr().out
    assert (
        next(tmp_path.glob("hits/*/*.csv"))
        .read_text()
        .startswith(f"1,1,{expected['_id']},")
    )


def test_stream_upsert_accepts_source_dir_table_and_keys(spark, awkward_dir, tmp_path):
    redeliver(
        read_table(spark, awkward_dir, "publication_feed"),
        str(tmp_path / "source"),
        to_date("arrived_at"),
        1,
    )
    run(
        "stream-upsert",
        f"{awkward_dir}/publications.parquet",
        tmp_path / "source",
        tmp_path / "table",
        "--keys",
        "_id",
    )
    stored_df = (
        CurrentPublications(spark, str(tmp_path / "table"))
        .read()
        .select("_id", "line_id")
    )
    assert_same_rows(
        stored_df,
        streams.warehouse_stream_upsert(spark, awkward_dir).select("_id", "line_id"),
    )


def test_warehouse_loads_accepted_records_and_overwrites_on_rerun(
    spark, tmp_path, capsys
):
    # Synthetic data: the second record violates the schema, and the last JSON line is deliberately truncated.
    records = [
        {"_id": "fits", "authors": [{"_id": "a"}], "keywords": ["k"]},
        {"_id": "odd", "venue": "plain"},
    ]
    (tmp_path / "dump.json").write_text(
        "[\n" + ",\n".join(json.dumps(record, indent=2) for record in records) + "\n]"
    )
    (tmp_path / "more.jsonl").write_text(
        '{"_id": "more", "authors": [null]}\n\n{"_id": "cu'
    )

    def read_column(table, name):
        return sorted(
            row[name]
            for row in spark.read.parquet(str(tmp_path / "warehouse" / table)).collect()
        )

    run("convert-dump", tmp_path / "dump.json", tmp_path / "lines")
    run("load-warehouse", tmp_path / "lines/status=accepted", tmp_path / "warehouse")
    assert (
        read_column("fact", "_id") == ["fits"]
        and json.loads(*read_column("quarantine", "raw_text")) == records[1]
    )

    source_args = (
        "--dump-files",
        tmp_path / "dump.json",
        "--json-lines",
        tmp_path / "more.jsonl",
    )
    run("load-raw", tmp_path / "warehouse", *source_args)
    assert (
        read_column("fact", "_id") == ["fits", "more"]
        and len(read_column("quarantine", "raw_text")) == 2
    )

    capsys.readouterr()
    run("preview", tmp_path / "more.jsonl", "--records", 1)
    assert set(PUBLICATION.names) <= set(capsys.readouterr().out.split())
