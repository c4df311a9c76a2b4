"""Convert database dumps containing one large, pretty-printed JSON array to JSON Lines.

A record runs from a line that starts with ``{`` to the next line that starts with ``}``. Both readers split a dump into
*fragments* (the ``piece`` column), each from one opening line up to the next, without loading a whole dump in one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    greatest,
    instr,
    left,
    lit,
    max_by,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructType

from citeloom.functions.json_text import is_json_object, unwrap_integers
from citeloom.operators.relational import drop_incomplete
from citeloom.operators.scaling import with_computed
from citeloom.operators.sequences import greatest_before
from citeloom.sources import paths
from citeloom.sources.files import Paths, as_list

RECORDS_PER_FILE = 250_000
LINES_PER_BLOCK = 4096


def read_dump_fragments(spark: SparkSession, files: Paths) -> DataFrame:
    """Read dump text files as ``dump_name`` and ``piece``. The scan splits at opening lines and needs no shuffle."""
    chunk = col("value")
    chunks = spark.read.text(as_list(files), lineSep="\n{").selectExpr(
        "_metadata.file_name AS dump_name",
        "_metadata.file_block_start = 0 AS early",
        "value",
    )
    # No separator precedes a file's first chunk: it is the array's opening bracket or a record with its brace intact.
    is_preamble = col("early") & chunk.rlike(r"\A\s*+(\[|\z)") & ~chunk.contains("\n}")
    fragment = when(col("early") & chunk.startswith("{"), chunk).otherwise(
        concat(lit("{"), chunk)
    )
    return chunks.filter(~is_preamble).select("dump_name", fragment.alias("piece"))


def assemble_dump_fragments(
    lines: DataFrame, block_size: int = LINES_PER_BLOCK
) -> DataFrame:
    """Build ``dump_name`` and ``piece`` rows from an unordered table of ``dump_name``, ``line_id`` and ``line_text``.

    Lines are concatenated in blocks of consecutive IDs, each split independently. Only a block's *tail* (its last
    fragment) can be incomplete; it continues in the *heads* of the next blocks (their text before any opening line).
    """
    lines = lines.withColumn("block", col("line_id") - pmod("line_id", lit(block_size)))
    # The join below implies this filter. Applying it explicitly lets both consumers of the blocks reuse one shuffle.
    lines = drop_incomplete(lines, ["dump_name", "line_id", "block"])
    sorted_lines = sort_array(collect_list(struct("line_id", "line_text")))["line_text"]
    text = concat(lit("\n"), concat_ws("\n", sorted_lines))
    blocks = lines.groupBy("dump_name", "block").agg(
        split(text, r"\n\{").alias("parts")
    )
    parts = col("parts")
    num_starts = size("parts") - 1

    inner = blocks.select(
        "dump_name",
        explode(F.slice(parts, 2, greatest(num_starts - 1, lit(0)))).alias("text"),
    )

    # Truncate each head after its first closing line to avoid collecting lines outside any record.
    head = regexp_extract(parts[0], r"(?s)\A(.*?\n\}[^\n]*|.*)", 1)
    tail = when(num_starts > 0, parts[num_starts])
    boundaries = blocks.select(
        "dump_name", "block", posexplode(array(head, tail)).alias("is_tail", "text")
    ).dropna()
    start_block = when(col("is_tail") == 1, col("block")).otherwise(col("continues"))
    reassembled = (
        boundaries.join(
            _find_block_continuations(lines, block_size), ["dump_name", "block"]
        )
        .filter(start_block.isNotNull())
        .groupBy("dump_name", start_block)
        .agg(
            concat_ws(
                "", sort_array(collect_list(struct("block", "text")))["text"]
            ).alias("text")
        )
        .select("dump_name", "text")
    )
    return inner.union(reassembled).select(
        "dump_name", concat(lit("{"), "text").alias("piece")
    )


def _find_block_continuations(lines: DataFrame, block_size: int) -> DataFrame:
    """Compute ``continues`` for each block: if it begins mid-record, the earlier block where that record starts."""
    first_char = substring("line_text", 1, 1)
    has_open_record = max_by(
        first_char == "{", when(first_char.isin("{", "}"), col("line_id"))
    )
    blocks = lines.groupBy("dump_name", "block").agg(has_open_record.alias("left_open"))
    block_states = blocks.withColumn(
        "state", when(col("left_open").isNotNull(), struct("block", "left_open"))
    )
    bucket = call_function("div", col("block"), lit(block_size**2))
    previous_state = col("greatest_before")
    return greatest_before(
        block_states, ["dump_name"], "block", bucket, "state"
    ).select(
        "dump_name",
        "block",
        when(previous_state["left_open"], previous_state["block"]).alias("continues"),
    )


def normalize_json_dump(fragments: DataFrame) -> DataFrame:
    """Add ``record``: the fragment's record as one line of valid JSON, or null if unterminated or unrepairable."""
    fragment = col("piece")
    closing_pos = instr(fragment, "\n}")
    closing_line = regexp_extract(
        substr(fragment, closing_pos + 1), r"\A([^\n]*?),?[ \t\r]*(\n|\z)", 1
    )
    record_text = when(
        closing_pos > 0, concat(left(fragment, closing_pos), closing_line)
    )
    repaired = with_computed(fragments, "record", unwrap_integers(record_text))
    # Strip line breaks after validation: one left inside a string by a truncated line must still invalidate the record.
    json_line = when(
        is_json_object(col("record")), regexp_replace("record", r"[\r\n] *", "")
    )
    return with_computed(repaired, "record", json_line)


def write_json_lines(
    fragments: DataFrame, output: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write repaired records to ``output/status=accepted`` and raw invalid fragments to ``output/status=rejected``.

    Both partitions are written in one pass and committed together. Does nothing if ``output`` is already complete.
    """
    if paths.is_write_complete(fragments.sparkSession, output):
        return
    lines = normalize_json_dump(fragments).select(
        coalesce("record", to_json(struct("dump_name", "piece"))),
        when(col("record").isNull(), "rejected").otherwise("accepted").alias("status"),
    )
    writer = lines.write.mode(
        paths.get_save_mode(fragments.sparkSession, output)
    ).partitionBy("status")
    writer.option("maxRecordsPerFile", records_per_file).text(output)


def rechunk_json_array(
    spark: SparkSession,
    files: Paths,
    output: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Repair dump files and split them into JSON Lines files of at most ``records_per_file`` records."""
    write_json_lines(read_dump_fragments(spark, files), output, records_per_file)


def read_converted_dump(
    spark: SparkSession, path: str, schema: StructType, status: str = "accepted"
) -> DataFrame:
    """Read the accepted (or rejected) lines of a converted dump. Fields that do not match the schema are null."""
    lines = spark.read.json(
        path, schema=StructType(list(schema)).add("status", StringType())
    )
    return lines.filter(col("status") == status).drop("status")
