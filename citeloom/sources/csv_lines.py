"""Parse CSV files with headers that are stored as a table of ``file_name``, ``line_id`` and ``line_text``."""

import csv

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_csv, min_by, when

from citeloom.operators.scaling import collect_bounded, skew_join, with_computed
from citeloom.sources.files import CSV_DIALECT
from citeloom.workspace import materialize

MAX_HEADER_LAYOUTS = 1_000
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def parse_csv_fields(line: Column, num_fields: int) -> Column:
    """Parse the first ``num_fields`` CSV fields into a struct of ``_0``, ``_1`` ...; empty or missing ones are null."""
    return from_csv(
        line, ", ".join(f"_{index} string" for index in range(num_fields)), CSV_DIALECT
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse the data rows of all files into string columns and union them by column name.

    Each file's first line is its header, and headers may differ between files. Repeated headers and empty lines are
    skipped. Multiline records are not supported.
    """
    first_lines = lines.groupBy("file_name").agg(
        min_by("line_text", "line_id").alias("header")
    )
    headers = materialize(first_lines, "csv-headers")
    unique_headers = collect_bounded(
        headers.select("header").distinct(), MAX_HEADER_LAYOUTS, "different CSV headers"
    )
    layouts = {
        row.header: next(csv.reader([row.header.lstrip(_BYTE_ORDER_MARK)]))
        for row in sorted(unique_headers)
    }
    names = dict.fromkeys(
        name for layout in layouts.values() for name in layout if name
    )

    def get_col(name: str) -> Column:
        indices = {
            header: layout.index(name)
            for header, layout in layouts.items()
            if name in layout
        }
        cases = [
            when(col("header") == header, col(f"fields._{index}"))
            for header, index in indices.items()
        ]
        return coalesce(*cases).alias(name)

    line = col("line_text")
    rows = skew_join(lines, headers, "file_name").filter(
        (line != col("header")) & (line != "")
    )
    num_fields = max([1, *map(len, layouts.values())])
    return with_computed(rows, "fields", parse_csv_fields(line, num_fields)).select(
        [get_col(name) for name in names]
    )
