"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the labels and benchmark,
and processes the full output of the previous stage. All stages except the last preserve the input columns. Handling of
nulls, empty or long texts, ties and duplicate rows is defined by each stage's operator. Empty input gives empty output.

Usage: ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from citeloom.llm import decontamination, packing, simhash, substring_dedup, toxicity
from citeloom.llm.frames import AliasedFrame
from citeloom.llm.queries import trained_toxicity_model
from citeloom.operators.scaling import ensure_parallelism
from citeloom.sources.tables import read_table
from citeloom.workspace import Scratch


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on ``sf_dir``. Null and empty texts are kept."""
    return toxicity.drop_toxic(
        ensure_parallelism(docs), trained_toxicity_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash cluster. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents and update ``n_chars``. Drop documents that lose all their words."""
    aliased = AliasedFrame(docs)
    deduped_df = substring_dedup.remove_repeated_passages(
        aliased.rows.withColumns({"doc_id": aliased["doc_id"], "text": aliased["text"]})
    )
    is_unchanged = col("n_removed") == 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, aliased["n_chars"]).otherwise(
            length("text")
        )
    return aliased.restore(
        deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words"))), **updates
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word n-gram with any benchmark item in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, each with its source document IDs."""
    return packing.pack_documents(ensure_parallelism(docs))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Scratch(spark, "corpus-pipeline") as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return scratch.keep(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed sequences")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
