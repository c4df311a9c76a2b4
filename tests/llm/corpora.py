"""Small edge-case corpora for operator tests. All texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.brute_force import generate_text

PASSAGE = generate_text("passage", 120)

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "id",
    "version",
    "runs",
    "cut",
    "rank",
    "fingerprint",
    "evidence",
    "count",
    "leader",
    "_carried_0",
    "a.b",
]

EDGE_CASE_DOCUMENTS = [
    (7, None),
    (8, ""),
    (9, " \t\r\n"),
    (10, "One"),
    (11, "ONE"),
    (12, "two words"),
    (-5, f"{generate_text(1, 40)} {PASSAGE}\n{generate_text(2, 40)}"),
    (3, f"{PASSAGE} {generate_text(3, 30)}"),
    (2**40, f"{generate_text(4, 30)}\x0b{PASSAGE.replace(' ', '  ')}"),
    (
        13,
        f"{generate_text(5, 5)} {' '.join(PASSAGE.split()[20:100])} {generate_text(6, 5)}",
    ),
    (14, " ".join(PASSAGE.split()[5:17])),
    (15, " ".join(PASSAGE.split()[5:18])),
    (16, f"{generate_text(7, 90)} between {generate_text(7, 90)}"),
    (17, "a" * 1000),
    (18, "la di " * 300),
    (19, "la di " * 7),
    (20, "\x00" * 401),
    (21, "x" + "日本語" * 3 + generate_text(8, 100) + "é"),
    (22, "y" + "本語" + generate_text(8, 100) + "è"),
    (23, f"{generate_text(9, 50)} <|endoftext|> \x01 İß ǅ é 😀 it's"),
    (24, generate_text(10, 200)),
    (25, generate_text(10, 200)),
]
LONG_DOCUMENT = (26, f"{generate_text(11, 170_000)} {PASSAGE} {'z' * 300}")
NULL_AND_DUPLICATE_ID_ROWS = [
    (None, generate_text(12, 90)),
    (None, PASSAGE),
    (30, generate_text(13, 90)),
    (30, generate_text(13, 90)),
    (30, generate_text(10, 200)),
]


def make_documents_df(spark, documents, clashing=False):
    extra_columns = CONFLICTING_COLUMNS if clashing else []
    schema = ", ".join(
        ["doc_id long, text string", *(f"`{name}` string" for name in extra_columns)]
    )
    return spark.createDataFrame(
        [(*row, *extra_columns) for row in documents], schema
    ).coalesce(3)


def write_tables(output_dir, documents, labels=(), benchmark=()):
    """Write the input tables to ``output_dir`` and return its path. ``documents`` includes ``CONFLICTING_COLUMNS``."""
    tables = {
        "documents": (
            {
                "doc_id": pa.int64(),
                "text": pa.string(),
                "n_chars": pa.int64(),
                **dict.fromkeys(CONFLICTING_COLUMNS, pa.string()),
            },
            [
                (doc_id, text, text and len(text) or 0, *CONFLICTING_COLUMNS)
                for doc_id, text in documents
            ],
        ),
        "labels": ({"doc_id": pa.int64(), "toxic": pa.int32()}, labels),
        "benchmark": ({"item_id": pa.int64(), "text": pa.string()}, benchmark),
    }
    for name, (column_types, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
