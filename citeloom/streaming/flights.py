"""Scoring flights for cancellation risk as their CSV lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from citeloom.operators.classification import score_saved_model
from citeloom.operators.scaling import with_computed
from citeloom.sources.csv_lines import parse_csv_fields
from citeloom.sources.schemas import FLIGHT_LINE
from citeloom.streaming.files import Landing, stream_json

# Zero-based CSV column index of each feature.
FEATURE_POSITIONS = {"op_carrier": 1, "origin": 3, "dest": 4}

_SCORE_SCHEMA = "line_id long, op_carrier string, origin string, dest string, probability double, prediction int"


def score_lines(lines: DataFrame, model_path: str) -> DataFrame:
    """Return each line's features and cancellation risk. Lines with unseen categories, such as headers, are dropped."""
    parsed = with_computed(
        lines,
        "fields",
        parse_csv_fields(col("line_text"), max(FEATURE_POSITIONS.values()) + 1),
    )
    features = [
        col(f"fields._{index}").alias(name) for name, index in FEATURE_POSITIONS.items()
    ]
    return score_saved_model(parsed.select("line_id", *features), model_path)


def start_scoring(
    spark: SparkSession, landing: Landing, model_path: str, output_dir: str
) -> StreamingQuery:
    """Start or resume appending scores to ``output_dir/scores``. Spark's file sink commits each batch exactly once.

    Malformed lines are written to the same table with their raw text and file path; see :func:`read_malformed_lines`.
    """
    lines = stream_json(spark, landing, FLIGHT_LINE)
    is_valid = col("record.line_text").isNotNull()
    scores = score_lines(lines.filter(is_valid).select("record.*"), model_path)
    malformed = lines.filter(~is_valid).selectExpr(
        "text AS raw_line", "source.file_path AS file"
    )
    writer = landing.paced(
        scores.unionByName(malformed, allowMissingColumns=True).writeStream
    )
    return writer.start(
        f"{output_dir}/scores", "parquet", checkpointLocation=f"{output_dir}/checkpoint"
    )


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the committed scores."""
    return (
        spark.read.schema(_SCORE_SCHEMA)
        .parquet(f"{output_dir}/scores")
        .dropna(subset=["probability"])
    )


def read_malformed_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the ``raw_line`` and ``file`` of each committed line that was not a valid JSON flight record."""
    return (
        spark.read.schema("raw_line string, file string")
        .parquet(f"{output_dir}/scores")
        .dropna()
    )
