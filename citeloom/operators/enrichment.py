"""Enrich publication records with missing values from stored external service responses.

Every lookup is a join against a table with one row per query, so it never duplicates rows, and each stored response
is parsed once regardless of how many publications need it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lit,
    lower,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from citeloom.functions.publications import (
    distinct_values,
    extract_first_names,
    four_digit_year,
)
from citeloom.functions.titles import TITLE_SIMILARITY, find_first_sequence_match
from citeloom.operators.cleaning import filter_missing_author_name, has_nameless_author
from citeloom.operators.relational import fill_struct_field, union_all
from citeloom.operators.scaling import deal_out, skew_join, with_computed
from citeloom.sources.responses import (
    HTTP_OK,
    latest_searches,
    lookup_table,
    search_hits,
)


def get_latest_title_searches(
    publications: DataFrame, title_searches: DataFrame
) -> DataFrame:
    """Return ``query_title`` and ``body`` of the latest successful search for each title in ``publications``."""
    titles = publications.select(col("title").alias("query_title")).distinct()
    return deal_out(
        latest_searches(title_searches)
        .join(titles, "query_title")
        .select("query_title", "body")
    )


def resolve_venue(
    publications: DataFrame,
    title_searches: DataFrame,
    threshold: float = TITLE_SIMILARITY,
) -> DataFrame:
    """Add ``venue_name``: the venue's display name, falling back to the venue from a title search.

    The fallback uses the first hit whose title similarity is at least ``threshold``, which may not be the best match.
    """
    display_name = col("venue.name_d")
    searches = get_latest_title_searches(
        publications.filter(display_name.isNull()), title_searches
    )
    hits = with_computed(
        searches,
        "hits",
        F.filter(search_hits(col("body")), lambda hit: hit["venue"].isNotNull()),
    )
    titles = with_computed(
        hits, "titles", transform("hits.title", lambda title: lower(title))
    )
    match_index = find_first_sequence_match(
        lower("query_title"), col("titles"), threshold
    )
    venues = titles.select(
        col("query_title").alias("title"),
        get("hits.venue", match_index).alias("venue_name"),
    )
    joined = skew_join(publications, venues, "title", "left")
    return joined.select(
        *publications.columns, coalesce(display_name, "venue_name").alias("venue_name")
    )


def expand_venue_name(
    publications: DataFrame, lookup_responses: DataFrame
) -> DataFrame:
    """Add ``full_venue_name`` from the venue service's response for ``venue_name``, or null if there is none."""
    venues = lookup_table(lookup_responses, "venue", "venue_name", "full_venue_name")
    return skew_join(publications, venues, "venue_name", "left").select(
        *publications.columns, "full_venue_name"
    )


def enrich_venues(
    publications: DataFrame, title_searches: DataFrame, lookup_responses: DataFrame
) -> DataFrame:
    """Add ``venue_name`` and ``full_venue_name``, and use the latter to fill missing ``venue.name_d`` values."""
    enriched = expand_venue_name(
        resolve_venue(publications, title_searches), lookup_responses
    )
    return fill_struct_field(enriched, "venue", "name_d", col("full_venue_name"))


def resolve_authors(publications: DataFrame, title_searches: DataFrame) -> DataFrame:
    """Return publications missing an author name, with ``author_names`` from all search hits for their title."""
    incomplete = filter_missing_author_name(publications)
    authors = get_latest_title_searches(incomplete, title_searches).select(
        col("query_title").alias("title"),
        flatten(search_hits(col("body"))["authors"]).alias("author_names"),
    )
    names = coalesce("author_names", array().cast("array<string>"))
    return skew_join(incomplete, authors, "title", "left").select(
        *publications.columns, names.alias("author_names")
    )


def _with_gender(first_names: DataFrame, lookup_responses: DataFrame) -> DataFrame:
    genders = lookup_table(lookup_responses, "gender", "first_name", "gender")
    return skew_join(first_names, genders, "first_name", "left")


def lookup_genders(publications: DataFrame, lookup_responses: DataFrame) -> DataFrame:
    """Return ``_id``, ``author_first_names`` and ``genders`` (one per first name, null if the lookup has no result).

    ``publications`` must be unique by ``_id``.
    """
    names = publications.select(
        "_id",
        posexplode_outer(extract_first_names(col("authors"))).alias(
            "place", "first_name"
        ),
    )
    author_entry = when(
        col("place").isNotNull(), struct("place", "first_name", "gender")
    )
    return (
        _with_gender(names, lookup_responses)
        .groupBy("_id")
        .agg(sort_array(collect_list(author_entry)).alias("byline"))
        .select(
            "_id",
            concat_ws(",", "byline.first_name").alias("author_first_names"),
            col("byline.gender").alias("genders"),
        )
    )


def gender_share_by_year(
    publications: DataFrame, lookup_responses: DataFrame
) -> DataFrame:
    """Count named ``authorships`` by ``year`` and ``gender``, with ``year_share``. Unmatched names are ``unknown``."""
    names = (
        publications.select(
            four_digit_year(col("year")).cast("int").alias("year"), "authors"
        )
        .dropna(subset=["year"])
        .select(
            "year", explode(extract_first_names(col("authors"))).alias("first_name")
        )
    )
    counts = (
        _with_gender(names, lookup_responses)
        .groupBy("year", coalesce("gender", lit("unknown")).alias("gender"))
        .agg(count("*").alias("authorships"))
    )
    return counts.withColumn(
        "year_share",
        col("authorships") / F.sum("authorships").over(Window.partitionBy("year")),
    )


def get_required_lookups(publications: DataFrame) -> DataFrame:
    """Return one ``kind`` and ``query_text`` row per publication for each distinct lookup needed to enrich it."""

    def build_queries(kind: str, texts: Column) -> Column:
        return struct(lit(kind).alias("kind"), distinct_values(texts).alias("texts"))

    venue = col("venue.name_d")
    queries_by_kind = array(
        build_queries(
            "title", array(when(venue.isNull() | has_nameless_author(), col("title")))
        ),
        build_queries("venue", array(venue)),
        build_queries("gender", extract_first_names(col("authors"))),
    )
    lookups = publications.select(inline(queries_by_kind)).select(
        "kind", explode("texts").alias("query_text")
    )
    return lookups.filter(col("query_text") != "")


def get_lookup_calls(
    title_searches: DataFrame, lookup_responses: DataFrame
) -> DataFrame:
    """Return ``kind``, ``query_text`` and ``http_status`` for every call across all lookup services."""
    searches = title_searches.selectExpr(
        "'title' AS kind", "query_title AS query_text", "http_status"
    )
    lookups = lookup_responses.filter(col("kind") != "title").select(*searches.columns)
    return searches.union(lookups)


def pending_lookups(publications: DataFrame, calls: DataFrame) -> DataFrame:
    """Return required lookups that have no successful call, with their ``publication_count`` and ``failed_calls``.

    Required lookups and calls are counted in a single aggregation rather than joined, which avoids skew on hot keys.
    """
    status = col("http_status")
    return (
        union_all([get_required_lookups(publications), calls], by_name=True)
        .groupBy("kind", "query_text")
        .agg(
            count_if(status.isNull()).alias("publication_count"),
            count_if(status != HTTP_OK).alias("failed_calls"),
            count_if(status == HTTP_OK).alias("answers"),
        )
        .filter((col("publication_count") > 0) & (col("answers") == 0))
        .drop("answers")
    )
