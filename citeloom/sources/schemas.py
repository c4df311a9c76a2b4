"""Schemas of the input datasets."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING_ARRAY = ArrayType(StringType())


def _build_struct(names: str, **types: DataType) -> StructType:
    """Build a struct from space-separated field ``names``. Fields are strings unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names.split()]
    )


AUTHOR = _build_struct(
    "_id avatar bio email gid homepage name name_zh oid oid_zh orcid org org_zh orgid orgs orgs_zh position sid",
    orgs=_STRING_ARRAY,
    orgs_zh=_STRING_ARRAY,
)

VENUE = _build_struct(
    "_id issn name name_d name_s online_issn publisher raw raw_zh sid src t type",
    type=LongType(),
)

PUBLICATION = _build_struct(
    "_id abstract authors doi fos isbn issn issue keywords lang n_citation page_end page_start pdf references "
    "title url venue volume year",
    authors=ArrayType(AUTHOR),
    fos=_STRING_ARRAY,
    keywords=_STRING_ARRAY,
    references=_STRING_ARRAY,
    url=_STRING_ARRAY,
    venue=VENUE,
)

# One line of the change feed: a publication as a JSON payload, with its change and arrival timestamps.
FEED_LINE = _build_struct(
    "line_id arrived_at changed_at payload",
    line_id=LongType(),
    arrived_at=TimestampNTZType(),
    changed_at=TimestampNTZType(),
)

# Stored responses from the title search service and from the venue or first-name lookup services.
_CALL_FIELD_TYPES = {"fetched_at": TimestampNTZType(), "http_status": IntegerType()}
TITLE_SEARCH = _build_struct(
    "search_id query_title fetched_at http_status body",
    search_id=LongType(),
    **_CALL_FIELD_TYPES
)
LOOKUP_RESPONSE = _build_struct(
    "response_id kind query_text fetched_at http_status body",
    response_id=LongType(),
    **_CALL_FIELD_TYPES
)

# One numbered text line of a flight CSV file.
FLIGHT_LINE = _build_struct("line_id file_name line_text", line_id=LongType())

# The columns of the flight files that the jobs use.
FLIGHT_SCHEDULE_COLUMNS = (
    "fl_date",
    "op_carrier",
    "origin",
    "dest",
    "crs_dep_time",
    "crs_arr_time",
    "crs_elapsed_time",
    "distance",
)
FLIGHT_OUTCOME_COLUMNS = ("cancelled", "cancellation_code")
FLIGHT_COLUMNS = FLIGHT_SCHEDULE_COLUMNS + FLIGHT_OUTCOME_COLUMNS


def prune_schema(schema: StructType, field_paths: Iterable[str]) -> StructType:
    """``schema`` with only the fields named by dotted ``paths``, such as ``authors.name``; the nesting stays."""
    selected: dict[str, list[str]] = {}
    for path in field_paths:
        name, _, subpath = path.partition(".")
        selected.setdefault(name, []).append(subpath)

    def prune_type(data_type: DataType, subpaths: list[str]) -> DataType:
        if "" in subpaths:
            return data_type
        if isinstance(data_type, ArrayType):
            return ArrayType(prune_type(data_type.elementType, subpaths))
        return prune_schema(data_type, subpaths)

    return StructType(
        [
            StructField(name, prune_type(schema[name].dataType, subpaths))
            for name, subpaths in selected.items()
        ]
    )
