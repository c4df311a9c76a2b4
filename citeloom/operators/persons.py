"""Author disambiguation: resolve authorships to persons despite name variants, shared names and missing ids.

An author id is authoritative when present, which merges name variants and separates people with the same name. Other
authorships are resolved by *match keys*: ORCID, e-mail address, or name, optionally with organisation or field of
study. A key is used only if all identified authorships that share it belong to one person. Records are grouped by key
rather than compared pairwise, so very common names add no extra cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    left,
    length,
    lit,
    lower,
    max_by,
    md5,
    min_by,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    trim,
    try_element_at,
    when,
)

from citeloom.functions.characters import strip_accents
from citeloom.functions.publications import primary_domain
from citeloom.functions.titles import normalize_title
from citeloom.operators.cleaning import filter_missing_author_name
from citeloom.operators.enrichment import get_latest_title_searches
from citeloom.operators.scaling import skew_join, with_computed
from citeloom.operators.warehouse import author_rank
from citeloom.sources.responses import parse_publication_hits
from citeloom.workspace import materialize

# The columns that form each rule's match key, highest priority first.
MATCH_RULES = {
    "orcid": ("orcid",),
    "email": ("email",),
    "name and organisation": ("full_name", "org"),
    "initial and organisation": ("short_name", "org"),
    "name and field": ("full_name", "field"),
    "name": ("full_name",),
}

_AUTHORSHIP_KEY = ["_id", "author_rank"]


def lookup_missing_author_names(
    publications: DataFrame, title_searches: DataFrame
) -> DataFrame:
    """Add ``found_names``, the author list of the first matching search hit, for records missing an author name.

    A hit matches if it has the same normalised title and number of authors.
    """
    hits = parse_publication_hits(
        get_latest_title_searches(
            filter_missing_author_name(publications), title_searches
        )
    )
    author_lists = (
        hits.filter(
            normalize_title(col("title")) == normalize_title(col("query_title"))
        )
        .groupBy(col("query_title").alias("title"), size("authors").alias("team_size"))
        .agg(min_by("authors", "hit_rank").alias("found_names"))
    )
    with_author_count = publications.withColumn("team_size", size("authors"))
    return skew_join(
        with_author_count, author_lists, ["title", "team_size"], "left"
    ).drop("team_size")


def name_parts(name: Column) -> Column:
    """Split a name into lower-case, unaccented tokens, reordering ``Family, Given`` to put given names first."""
    normalized_name = regexp_replace(
        lower(strip_accents(name)), r"\A([^,]*),(.*)\z", "$2 $1"
    )
    return regexp_extract_all(normalized_name, lit(r"\p{L}+"), 0)


def disambiguate_authors(
    publications: DataFrame, title_searches: DataFrame
) -> DataFrame:
    """Return one row per authorship of distinct publications, with ``person_id``, ``person_name`` and ``evidence``.

    An identified person gets their most frequent name variant; anyone else keeps the name as written, falling back to
    the title search result. Authorships that match no author id are grouped into new persons by their highest-priority
    match key, and each authorship without any match key becomes a separate person.
    """
    authorships = materialize(
        _prepare_authorships(publications, title_searches), "authorships"
    )
    is_identified = col("author_id").isNotNull()
    identified = authorships.filter(is_identified)
    fallback_key = coalesce(
        get(array_compact(_build_match_keys()), 0), concat_ws("#", *_AUTHORSHIP_KEY)
    )
    resolved = authorships.join(
        _match_unidentified_authors(authorships.filter(~is_identified), identified),
        _AUTHORSHIP_KEY,
        "left",
    ).withColumn(
        "person_id",
        coalesce("author_id", "owner", concat(lit("new-"), md5(fallback_key))),
    )
    evidence = coalesce(
        when(is_identified, "author id"),
        get(lit(list(MATCH_RULES)), "kind"),
        lit("new person"),
    )
    return skew_join(
        resolved, _get_canonical_names(identified), "person_id", "left"
    ).select(
        *_AUTHORSHIP_KEY,
        "author_id",
        "author_name",
        "person_id",
        coalesce("usual_name", "resolved_name").alias("person_name"),
        evidence.alias("evidence"),
    )


def _match_unidentified_authors(
    unidentified: DataFrame, identified: DataFrame
) -> DataFrame:
    """Return the rule index (``kind``) and author id (``owner``) of each authorship's best unambiguous match, if any."""

    def explode_match_keys(authorships: DataFrame) -> DataFrame:
        exploded = authorships.select(
            *_AUTHORSHIP_KEY,
            "author_id",
            posexplode(_build_match_keys()).alias("kind", "clue"),
        )
        return exploded.dropna(subset=["clue"])

    author_id = F.min("author_id")
    is_unambiguous = F.min("author_id") == F.max("author_id")
    unambiguous_keys = (
        explode_match_keys(identified)
        .groupBy("clue")
        .agg(when(is_unambiguous, author_id).alias("owner"))
        .dropna()
    )
    matches = skew_join(explode_match_keys(unidentified), unambiguous_keys, "clue")
    return matches.groupBy(*_AUTHORSHIP_KEY).agg(
        min_by("owner", "kind").alias("owner"), F.min("kind").alias("kind")
    )


def _get_canonical_names(identified: DataFrame) -> DataFrame:
    name = col("author_name")
    name_counts = (
        identified.filter(trim(name) != "")
        .groupBy(col("author_id").alias("person_id"), name)
        .count()
    )
    return name_counts.groupBy("person_id").agg(
        max_by(name, struct("count", length(name), name)).alias("usual_name")
    )


def _prepare_authorships(
    publications: DataFrame, title_searches: DataFrame
) -> DataFrame:
    def normalize_text(text: Column) -> Column:
        return nullif(lower(trim(text)), lit(""))

    author, parts = col("author"), col("parts")
    # If the looked-up name already appears elsewhere in the author list, the two lists are ordered differently.
    lookup_name = get("found_names", col("author_rank") - 1)
    fallback_name = when(array_position("authors.name", lookup_name) == 0, lookup_name)
    authorships = author_rank(lookup_missing_author_names(publications, title_searches))
    with_names = authorships.withColumn(
        "resolved_name", coalesce(author["name"], fallback_name)
    )
    given_name = get(parts, 0)
    family_name = try_element_at(parts, lit(-1))
    return with_computed(with_names, "parts", name_parts(col("resolved_name"))).select(
        "_id",
        "author_rank",
        nullif(author["_id"], lit("")).alias("author_id"),
        author["name"].alias("author_name"),
        "resolved_name",
        concat(given_name, lit(" "), family_name).alias("full_name"),
        concat(left(given_name, lit(1)), lit(" "), family_name).alias("short_name"),
        normalize_text(primary_domain(col("fos"))).alias("field"),
        *(
            normalize_text(author[name]).alias(name)
            for name in ("orcid", "email", "org")
        ),
    )


def _build_match_keys() -> Column:
    """Build an array with one string key per match rule. A key is null if any of its columns is null."""

    def build_key(rule_index: int, columns: tuple[str, ...]) -> Column:
        return concat(
            lit(str(rule_index)),
            *(concat(lit("\N{UNIT SEPARATOR}"), column) for column in columns),
        )

    return array(
        [build_key(*indexed_rule) for indexed_rule in enumerate(MATCH_RULES.values())]
    )
