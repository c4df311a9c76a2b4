"""Ingestion tests. All dump text and feed lines are synthetic, and some are intentionally malformed."""

import json
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, StructType

from citeloom.functions.json_text import unwrap_integers
from citeloom.plans import ingestion
from citeloom.sources import dumps, feed, files
from citeloom.sources.schemas import PUBLICATION, prune_schema
from citeloom.sources.tables import read_publications, read_table
from citeloom.workspace import Scratch
from tests.support import assert_same_rows, column, load, physical_plan, rows, settings


def write_files(data_dir, table_name, filename_col, output_dir):
    output_dir.mkdir()
    lines = sorted(
        load(data_dir, table_name),
        key=lambda line: (line[filename_col], line["line_id"]),
    )
    for filename, file_lines in groupby(lines, key=lambda line: line[filename_col]):
        (output_dir / filename).write_text(
            "".join(line["line_text"] + "\n" for line in file_lines), encoding="utf-8"
        )
    return sorted(map(str, output_dir.iterdir()))


def count_normalized_records(fragments):
    return Counter(column(dumps.normalize_json_dump(fragments), "record"))


def test_integers_are_unwrapped_outside_strings_only(spark):
    text = r'{"t": "a (b) \" NumberInt(7) \\", "y": NumberInt(-2001), "long": "%s"}' % (
        r"\n" * 50_000
    )
    repaired = spark.range(1).select(unwrap_integers(lit(text))).first()[0]
    assert repaired == text.replace("NumberInt(-2001)", "-2001")


@pytest.mark.parametrize("block_size", [1, 25, 4096])
def test_dump_records_are_independent_of_file_splits_and_block_size(
    spark, data_dir, tmp_path, block_size
):
    dump_files = write_files(data_dir, "dump_lines", "dump_name", tmp_path / "dumps")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        expected = count_normalized_records(
            dumps.read_dump_fragments(spark, dump_files)
        )
    assert (
        count_normalized_records(
            dumps.assemble_dump_fragments(
                read_table(spark, data_dir, "dump_lines"), block_size
            )
        )
        == expected
    )


def test_rechunking_preserves_records_across_partitions_and_limits_file_size(
    spark, tiny_dir, tmp_path
):
    records = load(tiny_dir, "publications")
    output_dir = tmp_path / "lines"
    text = ",\n".join(json.dumps(record, indent=4) for record in records).replace(
        '"type": 1\n', '"type": NumberInt(1)\n'
    )
    (tmp_path / "dump.json").write_text(f"[\n{text}\n]\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "60000"}):
        assert (
            dumps.read_dump_fragments(
                spark, str(tmp_path / "dump.json")
            ).rdd.getNumPartitions()
            > 3
        )
        dumps.rechunk_json_array(
            spark, str(tmp_path / "dump.json"), str(output_dir), records_per_file=7
        )

    lines_per_file = [
        file.read_text().splitlines()
        for file in output_dir.glob("status=accepted/part-*")
    ]
    assert max(map(len, lines_per_file)) == 7
    assert sorted(
        json.dumps(json.loads(line)) for lines in lines_per_file for line in lines
    ) == sorted(map(json.dumps, records))


def test_malformed_records_are_quarantined_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path
):
    fragments = dumps.assemble_dump_fragments(
        read_table(spark, awkward_dir, "dump_lines")
    )
    dumps.write_json_lines(fragments, str(tmp_path))
    files_before = sorted(tmp_path.rglob("part-*"))
    dumps.write_json_lines(fragments, str(tmp_path))

    assert sorted(tmp_path.rglob("part-*")) == files_before
    rejected = column(
        dumps.read_converted_dump(
            spark, str(tmp_path), StructType.fromDDL("piece string"), "rejected"
        ),
        "piece",
    )
    assert len(rejected) == 4
    assert all(
        any(marker in text for text in rejected)
        for marker in ("never closed", '"cut', "trailing", "ends here")
    )


def test_load_feed_writes_typed_records_and_quarantines_rejected_lines(
    spark, awkward_dir, tmp_path
):
    lines = read_table(spark, awkward_dir, "publication_feed")
    feed.load_feed(lines, str(tmp_path))
    accepted, rejected = (
        spark.read.parquet(str(tmp_path / f"status={name}"))
        for name in ("accepted", "rejected")
    )
    assert accepted.select(*PUBLICATION.names).schema == PUBLICATION
    assert_same_rows(
        rejected.select(*lines.columns), lines.join(accepted, "line_id", "left_anti")
    )


def iter_field_paths(data_type, path):
    yield path, data_type.typeName()
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_field_paths(field.dataType, f"{path}.{field.name}")
    elif isinstance(data_type, ArrayType):
        yield from iter_field_paths(data_type.elementType, f"{path}[]")


def has_value_at_path(value, path_segments):
    if value is None or not path_segments:
        return value is not None
    children = value if path_segments[0] == "[]" else [value.get(path_segments[0])]
    return any(has_value_at_path(child, path_segments[1:]) for child in children)


def test_inferred_schema_matches_spark_inference_and_includes_counts(
    spark, sample_dir, tmp_path
):
    documents = []
    for line in load(sample_dir, "publication_feed"):
        try:
            documents.append(json.loads(line["payload"] or ""))
        except ValueError:
            continue
    (tmp_path / "feed.jsonl").write_text("\n".join(map(json.dumps, documents)))
    field_types = [
        pair
        for field in files.scan_json(spark, str(tmp_path)).schema
        for pair in iter_field_paths(field.dataType, field.name)
    ]
    field_counts = [
        (
            p,
            dtype,
            sum(
                has_value_at_path(d, p.replace("[]", ".[]").split("."))
                for d in documents
            ),
        )
        for p, dtype in field_types
    ]
    expected = [row for row in field_counts if row[2]]
    assert_same_rows(ingestion.infer_feed_schema(spark, sample_dir), expected)
    assert_same_rows(
        feed.infer_json_schema(feed.scan_lines(spark, str(tmp_path))), expected
    )


def test_schema_inference_handles_mixed_types_and_malformed_lines(spark, monkeypatch):
    def assert_no_python_udfs_and_store(scratch, df, original_store=Scratch.store):
        assert not re.search("Python|Arrow|Pandas", physical_plan(df))
        return original_store(scratch, df)

    monkeypatch.setattr(Scratch, "store", assert_no_python_udfs_and_store)
    lines = [
        '{"n": 1, "x": 1, "mixed": {"deep": {"er": 1}}, "list": [[1], [], null], "Flag": true, "none": null}',
        '{"n": 1e2, "x": "1", "mixed": 3, "list": [], "big": 9223372036854775808, "flag": {}}',
        '{"twice": 1, "twice": 2.0, "dot.ted": 1, "dot": {"ted": 2}}',
        '{"n": NaN}',
        '{"n": 1} {"n": 2}',
        "[1]",
        None,
    ]
    actual = feed.infer_json_schema(
        spark.createDataFrame([(line,) for line in lines], "payload string")
    )
    assert sorted(rows(actual)) == [
        ("Flag", "boolean", 1),
        ("big", "double", 1),
        ("dot", "struct", 1),
        ("dot.ted", "long", 1),
        ("flag", "struct", 1),
        ("list", "array", 2),
        ("list[]", "array", 1),
        ("list[][]", "long", 1),
        ("mixed", "string", 2),
        ("n", "double", 2),
        ("twice", "double", 1),
        ("x", "string", 2),
    ]


def test_loading_flight_files_matches_loading_stored_lines(spark, data_dir, tmp_path):
    csv_files = write_files(data_dir, "flight_lines", "file_name", tmp_path / "flights")
    assert_same_rows(
        ingestion.load_flight_files(spark, csv_files),
        ingestion.flight_csv_load(spark, data_dir),
    )


def test_json_lines_round_trip_and_malformed_lines_are_skipped(
    spark, awkward_dir, tmp_path
):
    read_publications(spark, awkward_dir).write.json(str(tmp_path / "whole"))
    schema = prune_schema(PUBLICATION, ["_id", "authors.name", "venue"])
    actual = files.scan_json_typed(spark, str(tmp_path / "whole"), schema)
    assert_same_rows(
        actual, read_publications(spark, awkward_dir, "authors.name", "venue")
    )

    (tmp_path / "cut.json").write_text(
        '{"_id": "p\n{"_id": "q", "venue": "plain"}\n{"_id": "r"}'
    )
    assert column(
        files.scan_json_typed(spark, str(tmp_path / "cut.json"), schema), "_id"
    ) == ["r"]


def test_parsing_preserves_numeric_literals_and_rejects_json_injection(spark):
    cases = {
        '{"volume":3.10,"issue": 1e3 ,"title":"a: 1.50, \\" 2.0]","url":[-0.50,7]}': (
            ("3.10", "1e3", 'a: 1.50, " 2.0]', ["-0.50", "7"])
        ),
        '{"url": [%s], "volume": 1E+2}'
        % ", ".join(['"x"'] * 9000): ("1E+2", None, None, ["x"] * 9000),
        '{"_id":"a"}], "x": [1': None,
        '{"_id":"a"}, {}], "values": [{}': None,
        '{"_id":"a"}], "end": "end"}': None,
        '{"venue": {"type": 1.5}}': None,
        '{"volume": 01.5}': None,
        '{"volume": 1.5, 2.5: 3}': None,
    }
    parsed = feed.parse_records(
        spark.createDataFrame([(line,) for line in cases], "payload string")
    )
    actual = {
        line: row and (row.volume, row.issue, row.title, row.url)
        for line, row in parsed.collect()
    }
    assert actual == cases


def test_csv_and_parquet_round_trip(spark, tmp_path):
    df = files.create_inline_table(
        spark, [('say "hi", twice', " padded "), ("plain", None)], "a string, b string"
    )
    files.write_csv(df.repartition(2), str(tmp_path / "csv"), header=True)
    assert len(list(tmp_path.glob("csv/*.csv"))) == 1
    assert_same_rows(files.scan_csv(spark, str(tmp_path / "csv")), df)

    vectors = spark.createDataFrame([(1, Vectors.dense(1.5, 0.0))], ["id", "features"])
    files.sink_parquet(vectors, str(tmp_path / "vectors"))
    assert rows(files.scan_parquet(spark, str(tmp_path / "vectors"))) == rows(vectors)


def test_directory_with_unrelated_files_is_not_overwritten(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(AnalysisException, match="already exists"):
        files.sink_parquet(spark.range(1), str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        dumps.write_json_lines(
            dumps.assemble_dump_fragments(read_table(spark, awkward_dir, "dump_lines")),
            str(tmp_path),
        )
    assert (tmp_path / "notes.txt").read_text() == "keep me"
