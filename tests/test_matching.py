import random
import zlib

import pytest
from pyspark.sql.functions import greatest, length, levenshtein, lower

from citeloom.operators import catalog, persons
from citeloom.plans.catalog import catalog_venue_match, disambiguate_author_names
from citeloom.sources.schemas import TITLE_SEARCH
from citeloom.sources.tables import read_publications, read_table
from tests.awkward_tables import day, hit, make_search_response
from tests.support import load_distinct_records, publications, rows

ENTRY_SCHEMA = "entry_id long, title string, venue string"


def get_title_matches(spark, titles, entries, **options):
    titles_df = spark.createDataFrame([(title,) for title in titles], "title string")
    matches_df = catalog.match_venues(
        titles_df, spark.createDataFrame(entries, ENTRY_SCHEMA), **options
    )
    return dict(rows(matches_df.select("title", "entry_id")))


def test_blocking_has_high_recall_against_cross_join(spark, data_dir):
    titles_df = read_publications(spark, data_dir).filter(
        "venue.name_d IS NULL AND title <> ''"
    )
    titles_df = titles_df.select("_id", lower("title").alias("own")).distinct()
    similarity = 1 - levenshtein("own", lower("title")) / greatest(
        length("own"), length(lower("title"))
    )
    pairs_df = titles_df.repartition(8).crossJoin(
        read_table(spark, data_dir, "catalog_entries").dropna(subset=["venue"])
    )
    valid_matches = rows(
        pairs_df.select("_id", "entry_id", "venue", similarity.alias("s")).filter(
            "s >= 0.6 - 1e-12"
        )
    )
    expected_by_id = {row[0]: row for row in sorted(valid_matches, reverse=True)}

    actual = rows(catalog_venue_match(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(row[0] for row in rows(titles_df))
    assert all(row in valid_matches or row[1:] == (None, None, None) for row in actual)
    assert len(set(expected_by_id.values()) - set(actual)) <= 0.03 * len(expected_by_id)


def test_matches_lowest_entry_id_at_or_above_similarity_threshold(spark):
    entries = [
        (1, "abc defghi", None),
        (2, "abc dezzzz", "Edge"),
        (3, "abc defghi", "Exact"),
        (4, "one zzzzz", "Far"),
    ]
    assert get_title_matches(
        spark, ["ABC defghi", "one yyyyy", "?!"], [*entries, (5, "?!", "Marks")]
    ) == {
        "ABC defghi": 2,
        "one yyyyy": None,
        "?!": 5,
    }


def test_finds_match_beyond_head_of_large_block(spark):
    non_matches = [
        (entry_id, f"annual report {entry_id} {'z' * 60}", "Decoy")
        for entry_id in range(30)
    ]
    entries = [
        *non_matches,
        (40, "annual report xyq", "First"),
        (41, "annual report xyw", "Second"),
    ]
    assert get_title_matches(spark, ["Annual report xyz"], entries, head=4) == {
        "Annual report xyz": 40
    }


@pytest.mark.parametrize("copies", [1, 10])
def test_matches_title_without_shared_words_regardless_of_duplicates(spark, copies):
    assert get_title_matches(
        spark, ["Index"] * copies, [(1, "Imdex", "Typo"), (2, "Index", "Exact")]
    ) == {"Index": 1}


def test_matches_titles_with_typos_in_most_words(spark):
    # Synthetic titles with deliberate typos.
    rng = random.Random(1)
    titles = [
        ["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(4)]
        for _ in range(200)
    ]
    misspelt = [
        [word if i == 1 else f"{word[:4]}z{word[5:]}" for i, word in enumerate(words)]
        for words in titles
    ]
    matches = get_title_matches(
        spark,
        map(" ".join, titles),
        [(i, " ".join(words), "V") for i, words in enumerate(misspelt)],
    )
    assert sum(matches[" ".join(words)] == i for i, words in enumerate(titles)) >= 195


def test_matches_titles_without_spaces(spark):
    title = "图论方法在大规模引文网络中的应用研究"
    assert get_title_matches(spark, [title], [(1, title.replace("大", "小"), "V")]) == {
        title: 1
    }


def test_large_catalog_skips_edit_distance_for_titles_sharing_only_a_frequent_word(
    spark, monkeypatch
):
    # Synthetic titles with deliberate typos.
    rng = random.Random(2)
    pair_counts = []
    original_similar = catalog._similar

    def make_title(num_words):
        return " ".join(
            [
                "investigations",
                *(
                    "".join(rng.choices("abcdefghijklmnop", k=9))
                    for _ in range(num_words)
                ),
            ]
        )

    def similar_spy(pairs, threshold):
        pair_counts.append(pairs.count())
        return original_similar(pairs, threshold)

    titles = [*(make_title(6) for _ in range(200)), make_title(150)]
    entries = [
        (i, f"{title[:-21]}z{title[-20:-9]}", "V") for i, title in enumerate(titles)
    ]
    entries += [
        (300, "abc dezzzz", "Edge"),
        *((i, "No venue", None) for i in range(1_000, 41_000)),
    ]
    monkeypatch.setattr(catalog, "_similar", similar_spy)
    matches = get_title_matches(spark, [*titles, "ABC defghi"], entries, head=4)
    assert matches == {title: i for i, title in enumerate(titles)} | {"ABC defghi": 300}
    assert sum(pair_counts) <= 3 * len(titles)


def test_assigns_one_person_id_per_authorship(spark, data_dir):
    actual = disambiguate_author_names(spark, data_dir).collect()
    authorships = [
        (r["_id"], rank)
        for r in load_distinct_records(data_dir)
        for rank in range(1, len(r["authors"] or []) + 1)
    ]
    assert sorted((row["_id"], row.author_rank) for row in actual) == sorted(
        authorships
    )
    assert all(
        row.person_id and row.person_id == (row.author_id or row.person_id)
        for row in actual
    )


def test_merges_name_variants_and_separates_authors_with_same_name(spark):
    # These authors are fictional.
    authors = [
        {"_id": "north", "name": "Zoë Lind", "org": "North"},
        {"_id": "south", "name": "Zoe Lind", "org": "South"},
        {"name": "LIND, Zoe", "org": "north "},
        {"name": "Z. Lind", "org": "South"},
        {"name": "Zoe Lind"},
        {"name": "New Comer", "org": "East"},
        {"name": "Comer, New", "org": "East"},
        {"org": "North"},
        None,
    ]
    publications_df = publications(
        spark,
        *(
            {"title": f"Title {n}", "authors": [author]}
            for n, author in enumerate(authors)
        ),
    )
    response = make_search_response(
        hit("Another work", authors=["Other One"]),
        hit("TITLE 7.", authors=["Zoe Lind"]),
    )
    searches_df = spark.createDataFrame(
        [(1, "Title 7", day(1), 200, response)], TITLE_SEARCH
    )
    resolved = (
        persons.disambiguate_authors(publications_df, searches_df)
        .orderBy("_id")
        .collect()
    )
    person_ids = [row.person_id for row in resolved]
    assert (
        person_ids[:4] == ["north", "south", "north", "south"]
        and person_ids[7] == "north"
    )
    assert person_ids[5] == person_ids[6]
    assert [row.person_name for row in resolved[2:4]] == ["Zoë Lind", "Zoe Lind"]
    assert len({"north", "south", person_ids[4], person_ids[5], person_ids[8]}) == 5


def test_recovers_masked_author_ids_with_high_precision_and_recall(spark, sample_dir):
    records = load_distinct_records(sample_dir)
    masked_ids = {}
    for record in records:
        for rank, author in enumerate(record["authors"] or [], 1):
            if (
                author
                and author["_id"]
                and zlib.crc32(f"{record['_id']}{rank}".encode()) % 5 == 0
            ):
                masked_ids[record["_id"], rank], author["_id"] = author["_id"], None
    unmasked_ids = {
        author["_id"]
        for record in records
        for author in record["authors"] or []
        if author
    }

    resolved_df = persons.disambiguate_authors(
        publications(spark, *records), read_table(spark, sample_dir, "title_searches")
    )
    predicted_ids = {
        (row["_id"], row.author_rank): row.person_id
        for row in resolved_df.collect()
        if row.evidence != "new person"
    }
    num_correct = sum(
        predicted_ids.get(authorship) == person_id
        for authorship, person_id in masked_ids.items()
    )
    assert num_correct / sum(
        authorship in predicted_ids for authorship in masked_ids
    ) == pytest.approx(1, abs=0.1)
    assert num_correct / sum(
        person_id in unmasked_ids for person_id in masked_ids.values()
    ) == pytest.approx(1, abs=0.15)
