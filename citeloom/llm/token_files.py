"""Read and write binary files of Simple-8b encoded token ids.

A directory of these files holds a single token stream, with documents in ascending ``doc_id`` order. Each file is
self-describing, contains only whole documents, and can be memory-mapped and read without Spark (:func:`parse_file`).
All parts are little-endian and 8-byte aligned:

=================  ==========================================================================
header             ``HEADER``; files are ordered by ``section`` and ``offset``
doc_ids            int64 per document; the first ``unnamed`` values represent nulls
doc_offsets        int64: each document's start token offset in the file, plus the end offset
word_offsets       uint32: each block's start offset in ``words``, plus the end offset
escape_offsets     uint32: the same for ``escapes``
words              uint64
escapes            unsigned integers of ``escape_bytes`` bytes
trailer            ``TRAILER``
=================  ==========================================================================

A *section* is the part of the stream written by one task, and ``offset`` is the file's token offset within its section.
A reader therefore needs only one start offset per section to position any number of files in the stream.

Spark's text sink writes the raw bytes, one row per file. This supports any file system and uses Spark's commit
protocol, so task retries do not create duplicates. It is also why the files are named ``part-*.txt``.
"""

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    raise_error,
    substring,
    when,
    xxhash64,
)

from citeloom.llm import simple8b
from citeloom.llm.texts import offsets, slice_batch, extract_byte_ranges
from citeloom.llm.tokenizing import END_ID, DocumentEncoder, rebatch_by_tokens
from citeloom.operators.scaling import broadcast_if_small, task_count
from citeloom.operators.sequences import total_before
from citeloom.workspace import Scratch

TOKENS_PER_FILE = 1 << 22
MAGIC, TRAILER = b"S8BIDS02", b"S8BIDEND"
HEADER = np.dtype(
    [("magic", "S8"), ("section", "<i8"), ("offset", "<i8")]
    + [
        (name, "<i8")
        for name in (
            "tokens",
            "documents",
            "unnamed",
            "words",
            "escapes",
            "escape_bytes",
            "crc",
        )
    ]
)

_TOKENS_PER_BATCH = 1 << 19


class TokenFile(NamedTuple):
    """A parsed token file: document ``doc_ids[i]`` spans tokens ``doc_offsets[i]:doc_offsets[i + 1]`` of ``coded``."""

    doc_ids: pa.Array
    doc_offsets: np.ndarray
    coded: simple8b.EncodedIds


def _serialize_file(documents: pa.RecordBatch, section: int, offset: int) -> bytes:
    encoded = simple8b.encode(documents["ids"].flatten().to_numpy().view(np.uint32))
    parts = [
        documents["doc_id"].fill_null(0).to_numpy().astype("<i8"),
        offsets(documents["ids"].value_lengths().to_numpy()).astype("<i8"),
        encoded.word_offsets.astype("<u4"),
        encoded.escape_offsets.astype("<u4"),
        encoded.words.astype("<u8", copy=False),
        encoded.escapes.astype(f"<u{encoded.escapes.itemsize}"),
    ]
    body = b"".join(part.tobytes() + bytes(-part.nbytes % 8) for part in parts)
    counts = (
        encoded.count,
        len(documents),
        documents["doc_id"].null_count,
        len(encoded.words),
        len(encoded.escapes),
    )
    header = np.array(
        (MAGIC, section, offset, *counts, encoded.escapes.itemsize, zlib.crc32(body)),
        HEADER,
    )
    return header.tobytes() + body


def parse_file(content: bytes | memoryview) -> TokenFile:
    """Parse a token file into views of its bytes. Raise ``ValueError`` if it is truncated or corrupt."""
    content = memoryview(content).cast("B")
    if (
        len(content) < HEADER.itemsize
        or content[: len(MAGIC)] != MAGIC
        or content[-len(TRAILER) :] != TRAILER
    ):
        raise ValueError("Not a complete token file")
    header = np.frombuffer(content, HEADER, 1)[0]
    if zlib.crc32(content[HEADER.itemsize : -len(TRAILER)]) != header["crc"]:
        raise ValueError("The token file is damaged")
    n_block_offsets = -(-header["tokens"] // simple8b.IDS_PER_BLOCK) + 1
    layout = [
        ("<i8", header["documents"]),
        ("<i8", header["documents"] + 1),
        ("<u4", n_block_offsets),
        ("<u4", n_block_offsets),
        ("<u8", header["words"]),
        (f"<u{header['escape_bytes']}", header["escapes"]),
    ]
    parts, byte_offset = [], HEADER.itemsize
    for dtype, length in layout:
        parts.append(np.frombuffer(content, dtype, length, byte_offset))
        byte_offset += parts[-1].nbytes + -parts[-1].nbytes % 8
    doc_ids = pa.array(
        parts[0], mask=np.arange(header["documents"]) < header["unnamed"]
    )
    return TokenFile(
        doc_ids, parts[1], simple8b.EncodedIds(int(header["tokens"]), *parts[2:])
    )


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize all texts, append ``end_id`` to each, and write them in ascending ``doc_id`` order to a new directory.

    A null or empty text produces only ``end_id``. Texts are never truncated or split across files. Null ``doc_id``
    values sort first. Rows that share a ``doc_id`` are all written, including exact duplicates, ordered by text hash.
    Empty input produces a directory with no tokens. Other columns are not read.
    """
    spark = documents.sparkSession
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)

    def encode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        section = TaskContext.get().partitionId()
        offset = 0
        for file_batch in rebatch_by_tokens(encoder(batches), tokens_per_file):
            body = _serialize_file(file_batch, section, offset)
            offset += len(file_batch["ids"].flatten())
            # Release this batch so it does not stay in memory while the next one is buffered.
            del file_batch
            yield pa.record_batch({"body": pa.array([body], pa.binary())})

    texts = documents.select(col("doc_id").cast("long"), "text")
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(
        task_count(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    file_bodies = sorted_texts.mapInArrow(encode_files, "body binary").select(
        col("body").cast("string")
    )
    file_bodies.write.option("maxRecordsPerFile", 1).text(
        path, compression="none", lineSep=TRAILER.decode()
    )


def _read_header_field(name: str) -> Column:
    start = HEADER.fields[name][1] + 1
    big_endian = concat(*(substring("header", start + i, 1) for i in range(7, -1, -1)))
    return conv(F.hex(big_endian), 16, -10).cast("long")


def _compute_section_offsets(files: DataFrame) -> DataFrame:
    """Return ``(section, section_start)``, the global token offset of each section."""
    is_contiguous = F.sum("tokens") == F.max(col("offset") + col("tokens"))
    token_count = when(is_contiguous, F.sum("tokens")).otherwise(
        raise_error("A token file is missing or repeated")
    )
    with Scratch(files.sparkSession, "token-file-starts") as scratch:
        section_sizes = scratch.store(
            files.groupBy("section").agg(token_count.alias("tokens"))
        )
        section_starts = total_before(section_sizes, ["section"], "tokens", scratch)
        return scratch.keep(
            section_starts.select("section", col("total_before").alias("section_start"))
        )


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read a directory of token files as one ``(doc_id, start, n_tokens, ids)`` row per document.

    ``start`` is the global token offset. ``ids`` is an array of ints, or little-endian uint32 bytes if ``packed`` is
    set. A corrupt file raises an error, as does a gap or overlap between the files of a section.
    """

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, file_start in zip(
                batch["content"], batch["file_start"].to_pylist()
            ):
                doc_ids, doc_offsets, encoded = parse_file(content.as_buffer())
                doc_index = {
                    "doc_id": doc_ids,
                    "start": doc_offsets[:-1] + file_start,
                    "n_tokens": np.diff(doc_offsets),
                }
                for chunk in slice_batch(
                    pa.record_batch(doc_index), doc_index["n_tokens"], _TOKENS_PER_BATCH
                ):
                    start = chunk["start"][0].as_py() - file_start
                    bounds = offsets(chunk["n_tokens"].to_numpy())
                    ids = simple8b.decode(encoded, start, start + bounds[-1]).astype(
                        "<u4", copy=False
                    )
                    if packed:
                        ids_column = extract_byte_ranges(
                            ids.view(np.uint8), 4 * bounds[:-1], 4 * bounds[1:]
                        ).cast(pa.binary())
                    else:
                        ids_column = pa.ListArray.from_arrays(bounds, ids.view("<i4"))
                    yield chunk.append_column("ids", ids_column)

    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    files = files.select(
        "content", substring("content", 1, HEADER.itemsize).alias("header")
    )
    files = files.withColumns(
        {name: _read_header_field(name) for name in ("section", "offset", "tokens")}
    )
    with_offsets = files.join(
        broadcast_if_small(_compute_section_offsets(files)), "section", "left"
    )
    with_offsets = with_offsets.select(
        "content", (col("section_start") + col("offset")).alias("file_start")
    )
    id_type = "binary" if packed else "array<int>"
    return with_offsets.mapInArrow(
        decode_files, f"doc_id long, start long, n_tokens long, ids {id_type}"
    )
