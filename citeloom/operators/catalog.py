"""Match publications by title against a second bibliography, the catalog. Lower entry ids take precedence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    length,
    lower,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from citeloom.functions.titles import (
    SKETCH_WORDS,
    TITLE_SIMILARITY,
    band_count,
    band_width,
    edit_similarity,
    normalize_title,
    passes_sketch_filter,
    trigram_bands,
    trigram_sketch,
)
from citeloom.operators.scaling import (
    broadcast_if_small,
    deal_out,
    salted_join,
    skew_join,
    top_per_group,
    with_computed,
)
from citeloom.workspace import Scratch

BLOCK_HEAD = 64
# Approximate number of sketch comparisons that cost as much as shuffling and sorting one extra band of a title.
SKETCHES_PER_BAND = 256
MAX_BROADCAST_BLOCKS = 2_000_000

_SKETCH = [f"sketch{i}" for i in range(SKETCH_WORDS)]
_ENTRY_SKETCH = [f"entry_{name}" for name in _SKETCH]


def match_authors_by_title(publications: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``entry_count`` and ``author_names``: all authors of the entries with the same normalized title, in order."""
    keyed = publications.withColumn("_title", normalize_title(col("title")))
    entries = catalog.select(
        normalize_title(col("title")).alias("_title"), "entry_id", "authors"
    )
    author_lists = sort_array(
        collect_list(when(size("authors") > 0, struct("entry_id", "authors")))
    )["authors"]
    authors_by_title = (
        skew_join(entries, keyed.select("_title").distinct(), "_title", "left_semi")
        .groupBy("_title")
        .agg(
            count("*").alias("_entries"),
            array_compact(flatten(author_lists)).alias("_names"),
        )
    )
    return skew_join(keyed, authors_by_title, "_title", "left").select(
        *publications.columns,
        zeroifnull("_entries").alias("entry_count"),
        coalesce("_names", array().cast("array<string>")).alias("author_names"),
    )


def match_venues(
    publications: DataFrame,
    catalog: DataFrame,
    threshold: float = TITLE_SIMILARITY,
    head: int = BLOCK_HEAD,
) -> DataFrame:
    """Add ``entry_id``, ``venue`` and ``similarity`` from the lowest-id entry with a venue and a similar enough title.

    Edit similarity is exact, but candidate generation is approximate: it uses MinHash LSH on character trigrams to find
    entries that share a band with the title. In a large catalog most band collisions are false positives, so the join
    also filters pairs by the overlap of their trigram bit sketches. Even larger catalogs use wider bands, with the band
    count increased to maintain recall at the threshold. The result for a title depends only on that title and the
    catalog.
    """
    text = lower("title").alias("text")
    catalog_size = catalog.count()
    width = band_width(catalog_size // SKETCHES_PER_BAND)
    is_candidate = _candidate_filter(
        threshold, by_sketch=width < band_width(catalog_size)
    )
    entries = (
        catalog.dropna(subset=["title", "venue"])
        .groupBy(text)
        .agg(
            F.min("entry_id").alias("entry_id"),
            min_by("venue", "entry_id").alias("venue"),
        )
    )
    titles = publications.filter(col("title") != "").select(text).distinct()
    bands = trigram_bands(col("text"), band_count(threshold, width), width)
    sketch = trigram_sketch(col("text"))
    blocking_cols = {
        "length": length("text"),
        "bands": bands,
        **{name: sketch[i] for i, name in enumerate(_SKETCH)},
    }
    with Scratch(publications.sparkSession, "title-matches") as scratch:
        titles = scratch.store(
            deal_out(titles).withColumns(
                {**blocking_cols, "title_id": monotonically_increasing_id()}
            )
        )
        entries = scratch.store(deal_out(entries).withColumns(blocking_cols))
        entries = entries.withColumnsRenamed(
            {name: f"entry_{name}" for name in ("text", "length", *_SKETCH)}
        )
        matches = scratch.keep(
            _first(
                _search_blocks(titles, entries, is_candidate, threshold, head, scratch)
            )
        )
    joined = skew_join(publications.withColumn("text", text), matches, "text", "left")
    return joined.select(*publications.columns, "match.*")


def _candidate_filter(threshold: float, by_sketch: bool) -> Column:
    """Build the predicate that prunes title-entry pairs in a block before their texts are joined and compared."""
    max_length = greatest("length", "entry_length")
    length_filter = least("length", "entry_length") >= threshold * max_length - 1e-9
    sketches = ([col(name) for name in names] for names in (_SKETCH, _ENTRY_SKETCH))
    return (
        length_filter & passes_sketch_filter(*sketches, max_length, threshold)
        if by_sketch
        else length_filter
    )


def _search_blocks(
    titles: DataFrame,
    entries: DataFrame,
    is_candidate: Column,
    threshold: float,
    head: int,
    scratch: Scratch,
) -> DataFrame:
    """Find matches in the *blocks* of entries that share a band with a title, including each title's lowest-id match.

    The first pass compares the ``head`` lowest-id entries of each block. The second compares the rest, but only for
    titles that could still match a lower id there. A large block of similar titles therefore needs only the first pass.
    """
    entry_id = col("entry_id")
    cutoff_id = col("border")
    best_id = col("so_far")
    band = explode("bands").alias("band")
    texts = titles.select("title_id", "text")
    probe_cols = [band, "title_id", "length", *_SKETCH]
    postings = entries.select(band, entry_id, "entry_length", *_ENTRY_SKETCH)

    def match_pairs(pairs: DataFrame) -> DataFrame:
        candidates = (
            pairs.filter(is_candidate).select("title_id", "entry_id").distinct()
        )
        return _similar(
            deal_out(candidates)
            .join(texts, "title_id")
            .join(entries.drop("bands"), "entry_id"),
            threshold,
        )

    cutoff_entries = top_per_group(postings, ["band"], [entry_id], head).filter(
        col("rank") == head
    )
    large_blocks = scratch.store(
        cutoff_entries.select("band", entry_id.alias("border"))
    )
    large_blocks = broadcast_if_small(large_blocks, MAX_BROADCAST_BLOCKS)
    head_postings = (
        skew_join(postings, large_blocks, "band", "left")
        .filter(cutoff_id.isNull() | (entry_id <= cutoff_id))
        .drop("border")
    )
    head_matches = scratch.store(
        _first(
            match_pairs(
                titles.select(*probe_cols).join(head_postings.hint("merge"), "band")
            )
        )
    )

    probes = titles.join(head_matches, "text", "left").select(
        *probe_cols, col("match.entry_id").alias("so_far")
    )
    pending_probes = (
        skew_join(probes, large_blocks, "band")
        .filter(best_id.isNull() | (best_id > cutoff_id))
        .drop("border")
    )
    pending_probes = scratch.store(pending_probes)
    if pending_probes.isEmpty():
        return head_matches
    tail_postings = (
        skew_join(postings, large_blocks, "band")
        .filter(entry_id > cutoff_id)
        .drop("border")
    )
    return head_matches.union(
        match_pairs(
            salted_join(pending_probes, tail_postings, "band").filter(
                best_id.isNull() | (entry_id < best_id)
            )
        )
    )


def _similar(pairs: DataFrame, threshold: float) -> DataFrame:
    scored = with_computed(
        pairs, "similarity", edit_similarity(col("text"), col("entry_text"), threshold)
    )
    match = struct("entry_id", "venue", "similarity").alias("match")
    return scored.dropna(subset=["similarity"]).select("text", match)


def _first(matches: DataFrame) -> DataFrame:
    return matches.groupBy("text").agg(F.min("match").alias("match"))
