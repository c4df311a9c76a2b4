"""CLI commands for the training-data operators. Inputs are Parquet tables; output directories must not exist yet."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from citeloom.command_line import Program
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
from citeloom.llm.tokenizing import END_ID

_PROGRAM = Program(
    "citeloom.llm", "Spark jobs that prepare training data for language models."
)
COMMANDS = _PROGRAM.commands
command = _PROGRAM.command
main = _PROGRAM.main


@command
def identify_languages(
    spark: SparkSession, pages: str, labelled_documents: str, output: str
) -> None:
    """Train a language classifier on labelled documents and write the predicted language of each web page."""
    model = language_id.fit_text_model(spark.read.parquet(labelled_documents))
    language_id.identify_languages(spark.read.parquet(pages), model).write.parquet(
        output
    )


@command
def drop_toxic(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    labels: str = "",
    threshold: float = toxicity.THRESHOLD,
) -> None:
    """Filter out toxic documents. Without training labels, fall back to a lexicon of common English insults."""
    corpus = spark.read.parquet(documents)
    model = (
        toxicity.fit_toxicity_model(corpus, spark.read.parquet(labels))
        if labels
        else toxicity.build_lexicon_model()
    )
    toxicity.drop_toxic(corpus, model, threshold).write.parquet(output)


@command
def drop_near_duplicates(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> None:
    """Deduplicate documents with SimHash, keeping one per group of near-duplicates."""
    simhash.drop_near_duplicates(
        spark.read.parquet(documents), shingle_words, max_distance
    ).write.parquet(output)


@command
def cut_passages(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    window_words: int = substring_dedup.WINDOW_WORDS,
) -> None:
    """Write all documents, removing passages that already occur in an earlier document."""
    substring_dedup.remove_repeated_passages(
        spark.read.parquet(documents), window_words
    ).write.parquet(output)


@command
def cut_repeats(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    length: int = suffix_dedup.REPEAT_BYTES,
) -> None:
    """Write all documents, removing every occurrence of long repeated byte sequences."""
    suffix_dedup.remove_repeated_bytes(spark.read.parquet(documents), length).drop(
        "kept_bytes"
    ).write.parquet(output)


@command
def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    *,
    window_words: int = decontamination.WINDOW_WORDS,
) -> None:
    """Filter out documents that share a word n-gram with a benchmark item."""
    corpus = spark.read.parquet(documents)
    benchmark_items = spark.read.parquet(benchmark)
    decontamination.drop_contaminated(
        corpus, benchmark_items, window_words
    ).write.parquet(output)


@command
def find_neighbours(
    spark: SparkSession,
    embeddings: str,
    output: str,
    *,
    where: str = "true",
    k: int = 5,
    recall: float = curve_search.RECALL,
) -> None:
    """Write the approximate nearest neighbours of each row matching a SQL predicate (all rows by default)."""
    result = curve_search.find_nearest_neighbours(
        spark.read.parquet(embeddings), expr(where), k, recall=recall
    )
    result.neighbours.write.parquet(output)


@command
def format_chats(spark: SparkSession, conversations: str, output: str) -> None:
    """Repair conversation roles and write ChatML text with the assistant spans to train on."""
    chat.format_chats(spark.read.parquet(conversations)).write.parquet(output)


@command
def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    capacities: list[int] = packing.CAPACITIES,
    tokenizer: str = "",
    end_id: int = END_ID,
) -> None:
    """Tokenize documents and pack them into sequences of the allowed lengths."""
    corpus = spark.read.parquet(documents)
    packing.pack_documents(
        corpus, capacities, tokenizer_path=tokenizer, end_id=end_id
    ).write.parquet(output)


@command
def write_ids(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    tokenizer: str = "",
    end_id: int = END_ID,
) -> None:
    """Tokenize documents and write them as binary files of token ids."""
    token_files.write_token_files(
        spark.read.parquet(documents), output, tokenizer, end_id
    )
