import pytest
from pyspark.sql.functions import lit

from citeloom.llm import language_id, queries
from citeloom.sources.tables import read_table

PAGE_SCHEMA = "page_id long, url string, html string"
# All sentences and URLs are synthetic test data.
SENTENCES = {
    "de": "der schnelle braune Fuchs springt über den faulen Hund und läuft nicht weg ",
    "en": "the quick brown fox jumps over the lazy dog and then it walks away ",
    "fr": "le renard brun rapide saute au-dessus du chien paresseux et puis il part ",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SENTENCES.items(), (None, "no label"), (" ", "blank label"), ("EN", None)]
    return language_id.fit_text_model(
        spark.createDataFrame(rows, "lang string, text string")
    )


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    crawl_rows = [
        (None, f"https://www.alpha.example/{i}", SENTENCES["fr"]) for i in range(12)
    ]
    crawl_rows += [
        (None, f"https://site{i}.example/", SENTENCES["en"]) for i in range(20)
    ]
    crawl_rows += [
        (None, f"https://seite{i}.example/", SENTENCES["de"]) for i in range(8)
    ]
    cases = [
        (
            "de",
            "https://www.alpha.example/x",
            f'<html lang="en"><p>{SENTENCES["de"] * 3}</p>',
        ),
        ("de", "https://new.example/", "<HTML xml:lang='DE-at'><p>42</p>"),
        (
            "fr",
            "https://new.example/",
            '<meta http-equiv="Content-Language" content="fr">',
        ),
        ("fr", "https://user@WWW.alpha.example:8080/y", "<p>42</p>"),
        ("fr", "https://shop.alpha.example/", None),
        ("de", "http://beispiel.invalid.de", ""),
        ("en", None, '<html lang="tlh">'),
        (
            "en",
            "a.example",
            f"<script>{SENTENCES['de'] * 9}</script>{SENTENCES['en']}<!-- {SENTENCES['fr'] * 9}",
        ),
        (
            "de",
            "https://b.example",
            SENTENCES["en"] * 5_000 + "<" * 50_000 + SENTENCES["de"] * 15_000,
        ),
    ]
    pages_df = spark.createDataFrame(
        crawl_rows + [(i, *case[1:]) for i, case in enumerate(cases)], PAGE_SCHEMA
    )
    conflicting_columns_df = pages_df.withColumns(
        dict.fromkeys(["host", "votes", "lang", "prior"], lit("extra"))
    )
    rows = language_id.identify_languages(conflicting_columns_df, model).collect()
    predictions = sorted(row for row in rows if row.page_id is not None)
    assert len(rows) == len(crawl_rows) + len(cases)
    assert [row.lang for row in predictions] == [case[0] for case in cases]
    assert predictions[3].confidence > predictions[4].confidence > 0.5
    assert predictions[6][1:4] == (None, "tlh", None)


def test_handles_empty_inputs_and_ties(spark, model):
    blank_page_df = spark.createDataFrame([(1, None, None)], PAGE_SCHEMA)
    assert language_id.identify_languages(blank_page_df.limit(0), model).collect() == []
    assert language_id.identify_languages(blank_page_df, model).first()[-2:] == (
        "de",
        pytest.approx(1 / 3),
    )
    untrained_model = language_id.fit_text_model(
        spark.createDataFrame([], "lang string, text string")
    )
    assert (
        language_id.identify_languages(blank_page_df, untrained_model).first().lang
        == language_id.UNDETERMINED
    )


def test_text_only_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    trained_model = language_id.fit_text_model(docs_df.filter("doc_id % 2 = 0"))
    held_out_df = docs_df.filter("doc_id % 2 = 1").selectExpr(
        "doc_id page_id", "'' url", "text html", "lang truth"
    )
    predictions_df = language_id.identify_languages(held_out_df, trained_model).join(
        held_out_df, "page_id"
    )
    assert predictions_df.selectExpr("avg(int(lang = truth))").first()[0] >= 0.97


def test_sample_page_predictions_match_language_in_url_path(spark, sample_dir):
    predictions_df = queries.page_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "pages"), "page_id", "right"
    )
    assert (
        predictions_df.selectExpr("avg(int(lang <=> split(url, '/')[3]))").first()[0]
        >= 0.97
    )
