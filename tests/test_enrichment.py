"""Test the jobs that read stored API responses against record-by-record reference implementations."""

import json
import re
from difflib import SequenceMatcher
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from citeloom.functions.titles import find_first_sequence_match
from citeloom.operators import impact
from citeloom.sources import remote
from citeloom.sources.files import create_inline_table
from tests import support
from tests.awkward_tables import hit
from tests.support import (
    assert_same_rows,
    column,
    load_distinct_records,
    load,
    publications,
    rows,
)


def text_of(node):
    return (
        node.data
        if isinstance(node, minidom.Text)
        else "".join(map(text_of, node.childNodes))
    )


def parse_search_hits(body):
    try:
        document = minidom.parseString(body or "")
    except ExpatError:
        return []
    texts = [
        [
            [text_of(node) for node in element.getElementsByTagName(tag)]
            for tag in ("title", "venue", "author")
        ]
        for element in document.getElementsByTagName("hit")
    ]
    return [
        (next(iter(titles), None), next(iter(venues), None), authors)
        for titles, venues, authors in texts
    ]


def get_latest_response_bodies(responses, query_col, id_col):
    successful = sorted(
        (r for r in responses if r["http_status"] == 200),
        key=lambda r: (r["fetched_at"], r[id_col]),
    )
    return {response[query_col]: response["body"] for response in successful}


def full_venue_name(body):
    try:
        hits = json.loads(body)["result"]["hits"]
        return None if hits["@total"] == "0" else hits["hit"][0]["info"]["venue"]
    except (TypeError, ValueError, LookupError):
        return None


def ratio(left, right):
    return SequenceMatcher(None, left.lower(), right.lower(), autojunk=False).ratio()


def load_valid_records(data_dir):
    return [
        r
        for r in load_distinct_records(data_dir)
        if r["authors"] is not None and " " in (r["title"] or "")
    ]


def venues_by_brute_force(data_dir):
    searches = get_latest_response_bodies(
        load(data_dir, "title_searches"), "query_title", "search_id"
    )
    venue_lookups = [
        response
        for response in load(data_dir, "lookup_responses")
        if response["kind"] == "venue"
    ]
    venue_responses = get_latest_response_bodies(
        venue_lookups, "query_text", "response_id"
    )
    for record in load_valid_records(data_dir):
        if re.fullmatch("[0-9]+", record["issn"] or ""):
            existing_name, title = (record["venue"] or {}).get("name_d"), record[
                "title"
            ]
            matches = (
                v
                for t, v, _ in parse_search_hits(searches.get(title))
                if None not in (t, v) and ratio(title, t) >= 0.6
            )
            name = next(matches, None) if existing_name is None else existing_name
            full_name = full_venue_name(venue_responses.get(name))
            yield record, name, full_name, (
                full_name if existing_name is None else existing_name
            )


def compute_h_index(counts):
    return max(
        h for h in range(len(counts) + 1) if sum(count >= h for count in counts) >= h
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(0, 12), min_size=1, max_size=15), min_size=10, max_size=40
    )
)
def test_h_index_matches_reference_implementation(spark, authors):
    authors = [*authors, [10, 8, 5, 4, 3], [0, 0], [100], [10, 10, 10, 2]]
    papers = [
        (str(name), str(count))
        for name, counts in enumerate(authors)
        for count in counts
    ]
    df = spark.createDataFrame(
        [*papers, ("0", "n/a"), ("uncounted", None)],
        "author_name string, n_citation string",
    )
    assert_same_rows(
        impact.h_index(df),
        [(str(n), len(c), compute_h_index(c)) for n, c in enumerate(authors)],
    )
    assert_same_rows(
        impact.citations_per_author(df),
        [(str(n), sorted(c)[::-1]) for n, c in enumerate(authors)],
    )


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.text("ab ", max_size=9), st.text("ab ", max_size=9)),
        min_size=50,
        max_size=100,
    )
)
def test_first_sequence_match_agrees_with_difflib_ratio(spark, pairs):
    cases = [
        (title, [other, None, pairs[i - 1][1], title[1:]])
        for i, (title, other) in enumerate(pairs)
    ]
    cases += [("ab " * 90, ["ba " * 80]), ("a", [])]
    df = spark.createDataFrame(cases, "title string, others array<string>")
    actual = column(
        df.select(
            find_first_sequence_match(col("title"), col("others"), 0.6).alias("first")
        ),
        "first",
    )
    match_flags = [
        [other is not None and ratio(title, other) >= 0.6 for other in others]
        for title, others in cases
    ]
    assert actual == [
        flags.index(True) if any(flags) else None for flags in match_flags
    ]


def test_skewed_keyword_is_deduplicated_by_author_before_counting(spark):
    records = publications(
        spark,
        {"fos": ["f"], "keywords": ["k"], "authors": support.byline("a", "b", "a")},
    )
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = impact.top_keywords_by_field(records)
        assert re.search(
            r"Exchange hashpartitioning\([^)]*author_id", support.physical_plan(actual)
        )
        assert rows(actual) == [("f", 1, "k", 1, 2)]


def test_http_get_returns_no_response_status_for_unreachable_url(tmp_path):
    (tmp_path / "answer").write_text("Zoë", encoding="utf-8")
    assert remote.http_get((tmp_path / "answer").as_uri()) == (200, "Zoë")
    assert remote.http_get((tmp_path / "absent").as_uri()) == (
        remote.NO_RESPONSE_STATUS,
        None,
    )
