"""Parse potentially malformed JSON Lines with an explicit schema, or infer their schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    when,
)
from pyspark.sql.types import StructType

from citeloom.functions.json_text import is_json_object, parse_json_struct
from citeloom.operators.relational import union_all
from citeloom.operators.scaling import with_computed
from citeloom.sources.files import Paths, as_list, sink_parquet
from citeloom.sources.schemas import PUBLICATION
from citeloom.workspace import Scratch, session_settings

_VARIANT_TYPES = {
    "BIGINT": "long",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "VOID": "null",
}
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def has_text(line: Column) -> Column:
    """Return whether the line contains a non-whitespace character."""
    return line.rlike(r"\S")


def scan_lines(spark: SparkSession, files: Paths) -> DataFrame:
    """Read the raw lines of JSON Lines files or directories as ``payload``, skipping blank lines."""
    return (
        spark.read.text(as_list(files))
        .filter(has_text(col("value")))
        .select(col("value").alias("payload"))
    )


def to_payload_lines(archive: DataFrame) -> DataFrame:
    """Normalize archived feed payloads to JSON Lines: drop blank payloads and replace line breaks with spaces."""
    return archive.filter(has_text(col("payload"))).withColumn(
        "payload", regexp_replace("payload", r"[\r\n]", " ")
    )


def parse_records(lines: DataFrame, schema: StructType = PUBLICATION) -> DataFrame:
    """Parse ``payload`` into a ``record`` struct, or null if it is not a single JSON object matching the schema."""
    return with_computed(lines, "record", parse_json_struct(col("payload"), schema))


def select_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from :func:`parse_records`, replacing the payload with the record's fields."""
    return (
        parsed.filter(col("record").isNotNull())
        .select("*", "record.*")
        .drop("payload", "record")
    )


def load_feed(
    lines: DataFrame, output: str, schema: StructType = PUBLICATION
) -> DataFrame:
    """Parse each line once, write all rows partitioned by status, and return the stored table.

    ``output/status=accepted`` is a Parquet table with the schema's fields. ``output/status=rejected`` is the
    quarantine partition, which keeps the raw ``payload`` instead.
    """
    is_bad = col("record").isNull()
    classified = parse_records(lines, schema).withColumns(
        {
            "payload": when(is_bad, col("payload")),
            "status": when(is_bad, "rejected").otherwise("accepted"),
        }
    )
    return sink_parquet(
        classified.select("*", "record.*").drop("record"),
        output,
        partition_by=["status"],
    )


def infer_json_schema(lines: DataFrame) -> DataFrame:
    """Return each ``path`` populated in any ``payload``, with its ``data_type`` and non-null ``line_count``.

    Paths use dot notation, with ``[]`` for array elements. Mixed integer and fractional values widen to ``double``;
    other type conflicts fall back to ``string`` and omit nested paths. Lines that are not JSON objects are ignored.
    Spark's built-in inference provides no counts, so lines are parsed as variants and traversed breadth-first.
    """
    types = sort_array(collect_set("type"))
    is_numeric = types == lit(["double", "long"])
    data_type = (
        when(size(types) == 1, types[0])
        .when(is_numeric, "double")
        .otherwise("string")
        .alias("data_type")
    )
    spark = lines.sparkSession
    with Scratch(spark, "json-paths") as scratch, session_settings(
        spark, _ALLOW_DUPLICATE_KEYS_CONF
    ):
        by_path = _extract_path_types(lines, scratch).groupBy("path")
        line_count = count_if(col("type").isNull())
        parents = F.min("parents")
        path_stats = scratch.store(
            by_path.agg(
                data_type, line_count.alias("line_count"), parents.alias("parents")
            )
        )
        string_paths = path_stats.filter(col("data_type") == "string").select(
            col("path").alias("parent")
        )
        excluded_paths = path_stats.select(
            "path", explode("parents").alias("parent")
        ).join(string_paths, "parent")
        return scratch.keep(
            path_stats.join(excluded_paths, "path", "left_anti").drop("parents")
        )


def _node(path: Column, parents: Column, value: Column) -> Column:
    fields = value.try_cast("map<string, variant>")
    elements = value.try_cast("array<variant>")
    type_names = map_from_arrays(
        lit(list(_VARIANT_TYPES)), lit(list(_VARIANT_TYPES.values()))
    )
    scalar_type = coalesce(
        try_element_at(type_names, schema_of_variant(value)), lit("double")
    )
    node_type = (
        when(fields.isNotNull(), "struct")
        .when(elements.isNotNull(), "array")
        .otherwise(scalar_type)
    )
    return struct(
        path.alias("path"),
        parents.alias("parents"),
        node_type.alias("type"),
        value.alias("value"),
    )


def _child_nodes(node: Column) -> Column:
    """Return the non-null direct children of an object or array node. The root has a null path."""
    path, value = node["path"], node["value"]
    parents = array_compact(array_append(node["parents"], path))
    entries = map_entries(value.try_cast("map<string, variant>"))
    children = coalesce(
        transform(
            entries,
            lambda entry: _node(
                concat_ws(".", path, entry["key"]), parents, entry["value"]
            ),
        ),
        transform(
            value.try_cast("array<variant>"),
            lambda item: _node(concat(path, lit("[]")), parents, item),
        ),
    )
    return F.filter(children, lambda child: child["type"] != "null")


def _extract_path_types(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Emit each ``path`` with its ``parents`` and observed ``type``, plus one path-only row per line containing it."""
    root = _node(
        lit(None).cast("string"),
        array().cast("array<string>"),
        try_parse_json("payload"),
    )
    objects = lines.filter(is_json_object(col("payload")))
    level = objects.select(array(root).alias("open"), array().alias("counted"))
    children, path_dfs = col("found"), []
    while True:
        level = scratch.store(
            with_computed(
                level, "found", flatten(transform("open", _child_nodes))
            ).select(
                F.filter(
                    children, lambda node: node["type"].isin("struct", "array")
                ).alias("open"),
                array_distinct(
                    transform(children, lambda node: node.dropFields("value"))
                ).alias("typed"),
                array_except(children["path"], "counted").alias("new"),
                array_union(children["path"], "counted").alias("counted"),
            )
        )
        path_dfs += [
            level.select(inline("typed")).distinct(),
            level.select(explode("new").alias("path")),
        ]
        level = level.filter(size("open") > 0)
        if level.isEmpty():
            return union_all(path_dfs, by_name=True)
