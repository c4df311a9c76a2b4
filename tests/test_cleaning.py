import json

import pytest
from pyspark.sql.functions import col, explode, lit

from citeloom.functions import numbers
from citeloom.functions import publications as fields
from citeloom.operators import cleaning, relational
from citeloom.plans import warehouse
from citeloom.sources.schemas import PUBLICATION, VENUE
from citeloom.sources.tables import read_publications
from tests.support import assert_same_rows, byline, column, load, publications, rows


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return column(df.select(expression(col("value")).alias("result")), "result")


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (fields.word_count, {"One": 1, "One ": 2, "": 1, "a  b": 3, "a\tb": 1}),
        (
            fields.clean_number,
            {"Vol. 12": ".12", "3-4": "34", "IV": "", "1.5": "1.5", None: None},
        ),
        (
            fields.citation_count,
            {
                "007": 7,
                "999999999": 999999999,
                "1000000000": None,
                "7\n": None,
                "٣": None,
                "": None,
            },
        ),
        (fields.four_digit_year, {"2001": "2001", "0": None, " 2001": None}),
        (
            numbers.parse_number,
            {"1.0": 1.0, " -2e1 ": -20.0, "1d": None, "NaN": None, "n/a": None},
        ),
        (
            numbers.plain_decimal,
            {" -2.50 ": -2.5, "12e4": None, "1.": None, "+1": None},
        ),
    ],
)
def test_text_expressions(spark, expression, cases):
    assert evaluate(spark, expression, cases) == list(cases.values())


def test_primary_domain_uses_only_first_element(spark):
    domain_lists = [["a", "b"], [None, "b"], [], None]
    assert evaluate(spark, fields.primary_domain, domain_lists, "array<string>") == [
        "a",
        None,
        None,
        None,
    ]


def test_percentage_rounds_half_up(spark):
    assert evaluate(
        spark,
        lambda numerator: numbers.percentage(numerator, lit(2000)),
        [1, 3, 23, 2000],
        "long",
    ) == [0.1, 0.2, 1.2, 100]


def test_valid_publications_require_author_list_and_multi_word_title(spark):
    titles = ["One", "One ", "Two words", None]
    df = publications(
        spark,
        *({"title": title, "authors": []} for title in titles),
        {"title": "No authors"},
    )
    assert column(cleaning.filter_valid_publications(df), "title") == [
        "One ",
        "Two words",
    ]


def test_issn_filter_keeps_only_numeric_values(spark):
    df = publications(
        spark,
        *({"issn": issn} for issn in ["12345678", "1234-5678", "1234567X", "", None]),
    )
    assert column(cleaning.filter_numeric_issn(df), "issn") == ["12345678"]


def test_cleaning_preserves_columns_and_drops_only_exact_duplicates(spark):
    record = {
        "_id": "p",
        "title": "A title",
        "authors": byline("a"),
        "issn": "1",
        "volume": "No. 2",
        "issue": "3",
    }
    cleaned_df = cleaning.clean_publications(
        publications(spark, record, record, {**record, "url": ["elsewhere"]})
    )
    assert cleaned_df.columns == PUBLICATION.names
    assert column(cleaned_df, "volume") == [".2", ".2"]


def test_fill_struct_field_preserves_other_fields_and_creates_missing_struct(spark):
    df = publications(
        spark, {}, {"venue": {"raw": "R", "type": 2}}, {"venue": {"name_d": "Own"}}
    )
    venues = column(
        relational.fill_struct_field(df, "venue", "name_d", lit("X")), "venue"
    )
    assert all(list(venue.asDict()) == VENUE.names for venue in venues)
    assert [(v.name_d, v.raw, v.type) for v in venues] == [
        ("X", None, None),
        ("X", "R", 2),
        ("Own", None, None),
    ]


def test_relational_operators(spark):
    df = spark.createDataFrame(
        [("1.0", None, "x"), (None, "b", None)], ["label", "text", "Unnamed: 2"]
    )
    df = relational.drop_columns_matching(df)
    assert rows(relational.fill_nulls(df, "")) == [("1.0", ""), ("", "b")]
    assert rows(relational.drop_incomplete(df, ["text"])) == [(None, "b")]
    assert column(relational.cast_label(df, "label"), "label") == [1, None]
    assert rows(relational.count_rows(df, {"named": col("text") == "b"})) == [(2, 1)]
    assert rows(relational.preview(df, 1, ["text"])) == [("1.0", None)]
    assert relational.union_all([df, df]).count() == 4


def test_union_distinct_compares_mixed_types_as_strings(spark):
    ids_df = spark.createDataFrame([("p1",), ("7",)], "id string")
    counts_df = spark.createDataFrame([(7,), (8,)], "n long")
    assert sorted(column(relational.union_distinct([ids_df, counts_df]), "id")) == [
        "7",
        "8",
        "p1",
    ]


def test_warehouse_reload_overwrites_all_four_tables(spark, awkward_dir, tmp_path):
    stale_df = publications(
        spark, {"authors": byline("stale"), "keywords": ["stale"], "fos": ["stale"]}
    )
    warehouse.load_warehouse(stale_df, str(tmp_path))
    tables = warehouse.load_warehouse(
        read_publications(spark, awkward_dir), str(tmp_path)
    )

    assert tables.fact.columns == [*PUBLICATION.names, "author_rank", "author_id"]
    assert "stale" not in column(tables.fact, "author_id")
    assert_same_rows(
        tables.author, tables.fact.select("author_id", "author_rank").distinct()
    )
    assert_same_rows(tables.keyword, tables.fact.select(explode("keywords")).distinct())
    assert_same_rows(
        tables.field_of_study, tables.fact.select(explode("fos")).distinct()
    )
