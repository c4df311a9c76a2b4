"""Flight reports, and the sampling and encoding steps that prepare flights for model training."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators import encoding, flights, sampling
from citeloom.sources.tables import read_table


def read_labelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the complete flight records in ``data_dir`` that have a ``label``."""
    return flights.labelled_flights(read_table(spark, data_dir, "flights"))


def top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten carriers by flight count."""
    return flights.top_carriers(
        flights.outcome_counts(read_table(spark, data_dir, "flights"))
    )


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of flights for each cancellation code."""
    return flights.cancellation_reasons(
        flights.outcome_counts(read_table(spark, data_dir, "flights"))
    )


def carrier_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation count, rate and most frequent reason for each carrier and year."""
    return flights.carrier_cancellations(read_table(spark, data_dir, "flights"))


def class_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count and stratified sampling fraction for each class (cancelled or not)."""
    fractions = sampling.class_fractions(
        read_labelled_flights(spark, data_dir), "label"
    )
    return fractions.withColumnRenamed("count", "flight_count")


def _sample(labelled_df: DataFrame, target: sampling.Target) -> DataFrame:
    fractions = sampling.fractions_by_class(labelled_df, "label", target)
    return sampling.stratified_sample(
        labelled_df, "label", fractions, key="flight_id"
    ).select("flight_id", "label")


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the majority class to about half of the total flight count."""
    return _sample(read_labelled_flights(spark, data_dir), "half")


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the majority class to about the size of the minority class."""
    return _sample(read_labelled_flights(spark, data_dir), "minority")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each flight to the train or test set using a reproducible 70/30 split."""
    split_df = sampling.with_split(
        read_labelled_flights(spark, data_dir), key="flight_id"
    )
    return split_df.select("flight_id", "label", "split")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical column by descending frequency."""
    index = encoding.index_categories(
        read_labelled_flights(spark, data_dir), flights.ALL_FEATURES
    )
    return index.withColumnRenamed("count", "flight_count")


def encode_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each flight's features and return the vector size and active indices."""
    encoded_df = encoding.one_hot_positions(
        read_labelled_flights(spark, data_dir), flights.ALL_FEATURES
    )
    return encoded_df.select("flight_id", "label", "width", "active")
