"""Queries that run each operator with its production settings on a full table in a data directory.

Text and file outputs are summarized as per-document counts and digests, so runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from citeloom.llm import (
    chat,
    curve_search,
    decontamination,
    language_id,
    packing,
    simhash,
    substring_dedup,
    suffix_dedup,
    token_files,
    toxicity,
)
from citeloom.operators.scaling import ensure_parallelism
from citeloom.sources.tables import read_table
from citeloom.workspace import new_run_dir

_COLLAPSIBLE_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def trained_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on ``data_dir``, holding out 20% of the labels by a checksum of ``doc_id``."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity_model(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page, using text models trained on all documents."""
    model = language_id.fit_text_model(
        ensure_parallelism(
            read_table(spark, data_dir, "documents").select("lang", "text")
        )
    )
    return language_id.identify_languages(
        ensure_parallelism(read_table(spark, data_dir, "pages")), model
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scored_df = toxicity.score_toxicity(
        _read_texts(spark, data_dir), trained_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted,
        "n_hits",
        "n_mentions",
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Simple-8b token files, then read back each document's offset, length and checksum."""
    output_dir = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), output_dir)
    tokens_df = token_files.read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once, and summarize the result per document."""
    return suffix_dedup.remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams, and summarize the matched items."""
    contamination_df = decontamination.find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document, and summarize the result per document."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), _COLLAPSIBLE_WHITESPACE, " ")
    )
    deduplicated_df = substring_dedup.remove_repeated_passages(
        _read_texts(spark, data_dir)
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 512 to 4,096 tokens."""
    return packing.pack_documents(_read_texts(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding in the full table, excluding self-matches."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return curve_search.find_nearest_neighbours(
        embeddings_df, col("vec_id") % 50 == 0, k=5
    ).neighbours


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and near-duplicate group, linking documents within Hamming distance 2."""
    groups_df = simhash.find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation with valid roles as ChatML text, along with the spans to train on."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))
