"""Clean scheduled flight data and report on cancellations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, substring, when

from citeloom.functions.numbers import parse_number
from citeloom.operators import relational
from citeloom.sources.schemas import (
    FLIGHT_COLUMNS,
    FLIGHT_OUTCOME_COLUMNS,
    FLIGHT_SCHEDULE_COLUMNS,
)

# Features known before departure. The cancellation code is only set for cancelled flights, so it leaks the label.
ROUTE_FEATURES = ("op_carrier", "origin", "dest")
ALL_FEATURES = (*ROUTE_FEATURES, "cancellation_code")


def select_flight_columns(raw_flights: DataFrame) -> DataFrame:
    """Select the ten flight columns from a table with upper-case CSV headers, filling missing columns with null."""
    cleaned = relational.drop_columns_matching(raw_flights, "Unnamed")
    columns = {name.upper(): name for name in cleaned.columns}
    null_col = lit(None).cast("string")
    return relational.project_fields(
        cleaned, {name: columns.get(name.upper(), null_col) for name in FLIGHT_COLUMNS}
    )


def complete_flights(flights: DataFrame) -> DataFrame:
    """Drop flights with an incomplete schedule and default ``cancelled`` and ``cancellation_code`` to ``0`` (none)."""
    scheduled = relational.drop_incomplete(flights, FLIGHT_SCHEDULE_COLUMNS)
    return relational.fill_nulls(scheduled, dict.fromkeys(FLIGHT_OUTCOME_COLUMNS, "0"))


def with_label(flights: DataFrame) -> DataFrame:
    """Keep rows where ``cancelled`` parses to 0 or 1, and add that value as ``label``."""
    raw = col("cancelled")
    # Fast path: match the common representations without parsing them.
    parsed = (
        when(raw.isin("0.0", "0"), 0.0)
        .when(raw.isin("1.0", "1"), 1.0)
        .otherwise(parse_number(raw))
    )
    return flights.filter(parsed.isin(0.0, 1.0)).withColumn(
        "label", parsed.try_cast("int")
    )


def labelled_flights(flights: DataFrame) -> DataFrame:
    """Return flights with a complete schedule and a valid ``label``."""
    return with_label(complete_flights(flights))


def outcome_counts(flights: DataFrame) -> DataFrame:
    """Count complete ``flights`` by carrier and outcome, so the reports can share a single scan."""
    return (
        complete_flights(flights)
        .groupBy("op_carrier", *FLIGHT_OUTCOME_COLUMNS)
        .agg(F.count("*").alias("flights"))
    )


def top_carriers(outcomes: DataFrame, k: int = 10) -> DataFrame:
    """Rank the top ``k`` carriers by flight count, given the output of :func:`outcome_counts`."""
    return relational.top_groups(
        outcomes, "op_carrier", k, count="flight_count", weight="flights"
    )


def cancellation_reasons(outcomes: DataFrame) -> DataFrame:
    """Sum :func:`outcome_counts` by cancellation code, with each code's percentage. Code ``0`` means no reason."""
    return relational.share_by(
        outcomes, "cancellation_code", count="flight_count", weight="flights"
    )


def carrier_cancellations(flights: DataFrame) -> DataFrame:
    """Return the flight count, cancellation count and rate, and most common stated reason per carrier and year."""
    labelled = labelled_flights(
        flights.withColumn("stated_code", col("cancellation_code"))
    )
    reason, count = col("reason"), col("count")
    reason_counts = labelled.groupBy(
        "op_carrier",
        substring("fl_date", 1, 4).alias("year"),
        "label",
        when(col("label") == 1, col("stated_code")).alias("reason"),
    ).count()
    cancelled_count = F.sum(count * col("label"))
    return reason_counts.groupBy("op_carrier", "year").agg(
        F.sum(count).alias("flight_count"),
        cancelled_count.alias("cancelled_count"),
        (cancelled_count / F.sum(count)).alias("cancelled_share"),
        min_by(reason, when(reason.isNotNull(), struct(-count, reason))).alias(
            "top_reason"
        ),
    )
