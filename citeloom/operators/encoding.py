"""One-hot encoding of categorical columns into a single sparse vector."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    nvl2,
    struct,
    substring,
    when,
)

from citeloom.operators.scaling import collect_bounded
from citeloom.operators.sequences import number_within_key
from citeloom.workspace import materialize

MAX_CATEGORIES = 100_000


def _category_counts(
    df: DataFrame, columns: Sequence[str], weight_col: str | None
) -> DataFrame:
    pairs = [
        struct(
            lit(name).alias("column_name"), df[name].cast("string").alias("category")
        )
        for name in columns
    ]
    unpivoted = df.select(
        inline(array(pairs)), (col(weight_col) if weight_col else lit(1)).alias("count")
    )
    return (
        unpivoted.dropna()
        .groupBy("column_name", "category")
        .agg(F.sum("count").alias("count"))
    )


def index_categories(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Return ``column_name``, ``category``, ``count`` and a zero-based ``category_index`` for each category.

    Indices follow descending frequency, with ties in ascending category order. All columns are counted in one pass, and
    only the counts are sorted, in buckets, to support any cardinality. Rows are weighted by ``weight_col`` if given.
    """
    counts = _category_counts(df, columns, weight_col)
    neg_count = -col("count")
    keyed = counts.withColumn("place", struct(neg_count, "category"))
    ranked = number_within_key(
        keyed, ["column_name"], "place", struct(neg_count, substring("category", 1, 3))
    )
    return ranked.select(
        *counts.columns, (col("number") - 1).cast("int").alias("category_index")
    )


def fit_encoding(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> PipelineModel:
    """Fit a one-hot encoder that adds ``features`` for the categories in ``df`` and drops rows with any other value.

    A column with m categories gets a block of m - 1 positions in :func:`index_categories` order, with the last category
    encoded as all zeros, and the blocks are concatenated. Looking up ``column=category`` terms in one vocabulary builds
    the whole vector in one stage, whereas indexing, encoding and assembling would take several per column.
    """
    counts = collect_bounded(
        _category_counts(df, columns, weight_col),
        MAX_CATEGORIES,
        "categories to encode",
    )
    categories = {name: [] for name in columns}
    for row in sorted(counts, key=lambda row: (-row["count"], row.category)):
        categories[row.column_name].append(row.category)

    terms = ", ".join(
        f"concat({_to_sql_literal(f'{name}=')}, `{name}`)" for name in columns
    )
    is_known = " AND ".join(
        f"string(`{name}`) IN ({', '.join(map(_to_sql_literal, seen)) or 'NULL'})"
        for name, seen in categories.items()
    )
    term_stage = SQLTransformer(
        statement=f"SELECT *, array({terms}) AS categories FROM __THIS__ WHERE {is_known}"
    )
    vocabulary = [
        f"{name}={category}"
        for name, seen in categories.items()
        for category in seen[:-1]
    ]
    if not vocabulary:
        return PipelineModel(
            [term_stage, VectorAssembler(inputCols=[], outputCol="features")]
        )
    return PipelineModel(
        [
            term_stage,
            CountVectorizerModel.from_vocabulary(vocabulary, "categories", "features"),
        ]
    )


def one_hot(
    df: DataFrame, columns: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """One-hot encode ``columns`` using the categories in ``df``. Rows with a null in any of them are dropped."""
    return (
        fit_encoding(df, columns)
        .transform(df)
        .select(*df.columns, col("features").alias(output_col))
    )


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Concatenate the given vector and numeric columns into a ``features`` vector."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(df)


def one_hot_positions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the :func:`one_hot` vector as plain columns: its ``width`` and its ``active`` indices in ascending order.

    Joining with the category index avoids collecting the categories to the driver and requires no MLlib types.
    """
    index = materialize(index_categories(df, columns), "categories")
    cardinalities = dict(
        collect_bounded(
            index.groupBy("column_name").count(), len(columns), "encoded columns"
        )
    )
    encoded, active_indices, width = df, [], 0
    for i, name in enumerate(columns):
        block_size = max(cardinalities.get(name, 0) - 1, 0)
        idx = col("category_index")
        lookup = index.filter(col("column_name") == name).select(
            "category", when(idx < block_size, idx + width)
        )
        encoded = encoded.join(lookup.toDF(name, f"_place{i}"), name)
        active_indices.append(nvl2(f"_place{i}", array(f"_place{i}"), array()))
        width += block_size
    return encoded.select(
        *df.columns, lit(width).alias("width"), concat(*active_indices).alias("active")
    )


def _to_sql_literal(text: str) -> str:
    """Return a SQL string expression for ``text``. Hex encoding needs no escaping, regardless of parser settings."""
    return f"string(X'{text.encode().hex()}')"
