"""Tokenize a corpus that has no lexicon, using a lemma model trained on tagged sentences.

Characters of any script are transliterated using the ICU rules that ship with Spark. A word's candidate *readings*
(part-of-speech and lemma pairs) come from its own annotations and from edit rules learned from words with the same
suffix, and include the unchanged word. When a word is ambiguous, such as "timing" as a noun or a verb, the model
selects the reading whose part of speech best fits the previous and next tokens.
"""

import sys
from typing import NamedTuple

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    inline,
    least,
    left,
    lit,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    rank,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    transform_values,
    try_element_at,
    when,
    zeroifnull,
)

from citeloom.functions.characters import is_ascii
from citeloom.operators.relational import union_all
from citeloom.operators.scaling import collect_bounded, skew_join
from citeloom.operators.skipgram import vocabulary
from citeloom.operators.tokenizer import Tokenizer
from citeloom.sources.files import create_inline_table
from citeloom.workspace import Scratch

TRANSLITERATION = "Any-Latin; Latin-ASCII; [:Nonspacing Mark:] Remove"

# Boilerplate of scholarly texts, dropped in addition to Spark's English stop words.
SCHOLARLY_STOP_WORDS = """
doi preprint copyright peer reviewed org https et al author figure rights reserved permission used using biorxiv
medrxiv license fig elsevier pmc czi www
""".split()

# English contractions: irregular whole-word forms, then regular suffixes.
IRREGULAR_CONTRACTIONS = {
    "can't": "can not",
    "won't": "will not",
    "shan't": "shall not",
    "let's": "let us",
}
CONTRACTION_SUFFIXES = {
    "n't": " not",
    "'re": " are",
    "'ve": " have",
    "'ll": " will",
    "'d": " would",
    "'m": " am",
}

# Common English forms that suffix rules get wrong, as form:lemma. Each is weighted as several annotations.
IRREGULAR_FORMS = {
    "NOUN": """analyses:analysis analysis:analysis basis:basis children:child corpora:corpus corpus:corpus
        criteria:criterion feet:foot hypotheses:hypothesis indices:index matrices:matrix men:man mice:mouse news:news
        phenomena:phenomenon physics:physics series:series species:species teeth:tooth vertices:vertex women:woman""",
    "VERB": """began:begin begun:begin built:build chose:choose chosen:choose drawn:draw found:find gave:give given:give
        grew:grow grown:grow held:hold knew:know known:know led:lead made:make ran:run seen:see shown:show taken:take
        taught:teach took:take went:go written:write wrote:write""",
}

# Pseudocounts, measured in annotations, for irregular forms, suffix rules and the tag prior respectively.
IRREGULAR_WEIGHT = 20.0
ENDING_WEIGHT = 1.5
SMOOTHING = 10.0
MIN_WORDS_PER_SUFFIX = 12
# Readings with a share below this threshold are treated as annotation errors.
MIN_READING_SHARE = 0.02
# Number of most frequent unambiguous words to broadcast for a map-side lookup. All other words use a regular join.
MAX_BROADCAST_LEMMAS = 100_000

_MAX_SUFFIX_LENGTH = 5
_UNATTESTED_LEMMA_WEIGHT = 0.25
_WORD_PATTERN = r"\A[a-z]{2,}\z"
_CONTEXT_SIDES = ("before", "after")
_LEXICON_SCHEMA = "form string, kind string, replacement string"


class LemmaModel(NamedTuple):
    """Lemmatization statistics learned from tagged sentences.

    ``readings``: the frequency of each ``word``, ``tag`` and ``lemma`` combination.
    ``rules``: per suffix (``ending``), the ``share`` of words that have a given ``tag`` and whose lemma is formed by
    removing the last ``cut`` letters and appending ``added``.
    ``contexts``: per ``neighbour`` token and ``side``, the ``lifts`` that scale each tag's probability.
    """

    readings: DataFrame
    rules: DataFrame
    contexts: DataFrame


def build_spelling_lexicon(documents: DataFrame) -> DataFrame:
    """Build lexicon rows for every non-ASCII letter and every contraction in the ``text`` column."""
    spark = documents.sparkSession
    text = col("text")
    form = col("form")
    non_ascii = when(
        ~is_ascii(text), array_distinct(regexp_extract_all(text, lit(r"\P{ASCII}"), 0))
    )
    characters = collect_bounded(
        documents.select(explode(non_ascii)).distinct(),
        sys.maxunicode + 1,
        "characters",
    )
    transliterator = spark._jvm.com.ibm.icu.text.Transliterator.getInstance(
        TRANSLITERATION
    )
    spellings = transliterator.transliterate(
        "".join(f"{letter}\n" for (letter,) in characters)
    ).split("\n")[:-1]
    letters = [
        (letter, "letter", spelling)
        for (letter,), spelling in zip(characters, spellings, strict=True)
    ]

    normalized = replace(lower(text), lit("\N{RIGHT SINGLE QUOTATION MARK}"), lit("'"))
    contractions = regexp_extract_all(
        normalized, lit(r"(?<![a-z])[a-z]++(?:'[a-z]++)+"), 0
    )
    expanded = form
    for contraction, expansion in {
        **IRREGULAR_CONTRACTIONS,
        **CONTRACTION_SUFFIXES,
    }.items():
        expanded = regexp_replace(expanded, rf"{contraction}\b", expansion)
    forms = documents.select(explode(contractions).alias("form")).distinct()
    return create_inline_table(spark, letters, _LEXICON_SCHEMA).union(
        forms.select(form, lit("contraction"), expanded)
    )


def _with_neighbours(words: Column) -> list[Column]:
    """Return aligned arrays of words and their previous and next tokens, padded with "." as a sentence boundary."""
    pad = array(lit("."))
    before = F.slice(concat(pad, words), 1, size(words))
    after = F.slice(concat(words, pad), 2, size(words))
    return [words.alias("word"), before.alias("before"), after.alias("after")]


def _explode_suffixes() -> Column:
    lengths = sequence(lit(0), least(F.length("word") - 2, lit(_MAX_SUFFIX_LENGTH)))
    return explode(transform(lengths, lambda length: right("word", length))).alias(
        "ending"
    )


def _fit_suffix_rules(readings: DataFrame, min_words: int) -> DataFrame:
    """Learn suffix edit rules, weighting each distinct word equally because the rules are needed for rare words."""
    stem = regexp_extract(concat_ws(" ", "word", "lemma"), r"^(\w*)\w* \1", 1)
    edits = readings.select(
        "word",
        "tag",
        (F.length("word") - F.length(stem)).alias("cut"),
        substr("lemma", F.length(stem) + 1).alias("added"),
        (col("weight") / F.sum("weight").over(Window.partitionBy("word"))).alias(
            "words"
        ),
    )
    suffix_edits = edits.select("*", _explode_suffixes()).filter(
        col("cut") <= F.length("ending")
    )
    rule_counts = suffix_edits.groupBy("ending", "tag", "cut", "added").agg(
        F.sum("words").alias("words")
    )
    totals = rule_counts.withColumn(
        "total", F.sum("words").over(Window.partitionBy("ending"))
    )
    return totals.filter(col("total") >= min_words).selectExpr(
        "* EXCEPT (words, total)", "words / total AS share"
    )


def _compute_context_lifts(tokens: DataFrame) -> DataFrame:
    contexts = tokens.select(
        "tag", posexplode(array(*_CONTEXT_SIDES)).alias("side", "neighbour")
    ).dropna()
    grouped = (
        contexts.groupBy("side", "neighbour", "tag")
        .count()
        .groupBy("side", "neighbour")
    )
    tag_counts = map_from_entries(collect_list(struct("tag", "count"))).alias("counts")
    overall = (
        tokens.groupBy("tag")
        .count()
        .agg(struct(tag_counts, F.sum("count").alias("total")))
        .scalar()
    )

    def compute_lift(tag: Column, count: Column) -> Column:
        prior = count / col("overall.total")
        return (zeroifnull(try_element_at("counts", tag)) / prior + SMOOTHING) / (
            col("total") + SMOOTHING
        )

    neighbours = grouped.agg(tag_counts, F.sum("count").alias("total")).withColumn(
        "overall", overall
    )
    return neighbours.select(
        "side",
        "neighbour",
        transform_values("overall.counts", compute_lift).alias("lifts"),
    )


def fit_lemma_model(
    sentences: DataFrame, scratch: Scratch, min_words: int = MIN_WORDS_PER_SUFFIX
) -> LemmaModel:
    """Fit a lemma model on deduplicated ``tokens`` arrays of ``word``, ``tag`` and ``lemma`` structs.

    A suffix needs at least ``min_words`` words to get its own rules. Tokens with no tag or lemma serve only as context.
    """
    words = transform("tokens.word", lambda word: lower(word))
    zipped = arrays_zip(
        *_with_neighbours(words),
        *(col(f"tokens.{name}").alias(name) for name in ("tag", "lemma")),
    )
    tokens = (
        sentences.select("tokens")
        .dropna()
        .distinct()
        .select(inline(zipped))
        .withColumn("lemma", lower("lemma"))
    )
    tokens = scratch.store(
        tokens.filter(
            col("word").rlike(_WORD_PATTERN)
            & col("lemma").rlike(_WORD_PATTERN)
            & (col("tag") != "")
        )
    )
    readings = scratch.store(
        tokens.groupBy("word", "tag", "lemma").agg(
            F.count("*").cast("double").alias("weight")
        )
    )
    return LemmaModel(
        readings,
        scratch.store(_fit_suffix_rules(readings, min_words)),
        scratch.store(_compute_context_lifts(tokens)),
    )


def get_word_readings(words: DataFrame, model: LemmaModel) -> DataFrame:
    """Return the candidate ``readings`` of each vocabulary ``word`` as an array of ``tag``, ``lemma`` and ``share``."""
    word = col("word")
    weight = col("weight")
    by_word = Window.partitionBy("word")
    matches = skew_join(words.select(word, _explode_suffixes()), model.rules, "ending")
    longest = matches.withColumn(
        "rank", rank().over(by_word.orderBy(F.length("ending").desc()))
    ).filter("rank = 1")
    candidates = longest.withColumn(
        "lemma", concat(left(word, F.length(word) - col("cut")), "added")
    )
    candidates = candidates.join(
        words.select(word.alias("lemma"), lit(1.0).alias("attested")), "lemma", "left"
    )
    rule_weight = ENDING_WEIGHT * coalesce("attested", lit(_UNATTESTED_LEMMA_WEIGHT))
    forms = [
        (*pair.split(":"), tag, IRREGULAR_WEIGHT)
        for tag, pairs in IRREGULAR_FORMS.items()
        for pair in pairs.split()
    ]
    irregular = create_inline_table(
        words.sparkSession,
        forms,
        "word string, lemma string, tag string, weight double",
    )
    sources = [
        candidates.select(
            word, "tag", "lemma", (rule_weight * col("share")).alias("weight")
        ),
        model.readings.unionByName(irregular).join(words, "word", "left_semi"),
        words.select(
            word, lit("").alias("tag"), word.alias("lemma"), lit(1e-9).alias("weight")
        ),
    ]
    totals = (
        union_all(sources, by_name=True)
        .groupBy(word, "tag", "lemma")
        .agg(F.sum(weight).alias("weight"))
    )
    shares = totals.withColumn("share", weight / F.max(weight).over(by_word)).filter(
        col("share") >= MIN_READING_SHARE
    )
    return shares.groupBy(word).agg(
        collect_list(struct("tag", "lemma", "share")).alias("readings")
    )


def _disambiguate_lemmas(df: DataFrame, contexts: DataFrame) -> DataFrame:
    """Add ``lemma`` from the entry in ``readings`` that best fits the tokens ``before`` and ``after`` each word.

    Lifts are applied to the few candidate shares right after each join, so the full lift map is not shuffled per token.
    """

    def apply_lift(reading: Column) -> Column:
        lift = coalesce(try_element_at("lifts", reading["tag"]), lit(1))
        return struct(
            (reading["share"] * lift).alias("share"),
            *(reading[f].alias(f) for f in ("lemma", "tag")),
        )

    for side, join_key in enumerate(_CONTEXT_SIDES):
        lifts = (
            contexts.filter(col("side") == side).drop("side").toDF(join_key, "lifts")
        )
        df = (
            df.join(lifts, join_key, "left")
            .withColumn("readings", transform("readings", apply_lift))
            .drop("lifts")
        )
    return df.withColumn("lemma", array_max("readings")["lemma"])


def tokenize_in_context(
    documents: DataFrame,
    model: LemmaModel,
    scratch: Scratch,
    max_broadcast: int = MAX_BROADCAST_LEMMAS,
) -> DataFrame:
    """Replace ``text`` with ``tokens``: each document's lower-case lemmas in order, with stop words removed.

    A word is unambiguous if all its readings have the same lemma, so context is irrelevant. The most frequent
    unambiguous words are resolved with a broadcast lookup to avoid a shuffle join.
    """
    stop_words = sorted(
        {*StopWordsRemover.loadDefaultStopWords("english"), *SCHOLARLY_STOP_WORDS}
    )
    other_cols = [name for name in documents.columns if name != "text"]
    normalized = Tokenizer(build_spelling_lexicon(documents)).normalize(
        documents, "text"
    )
    tokens = regexp_extract_all("expanded", lit(r"[a-z0-9]+|[^\sa-z0-9]"), 0).alias(
        "tokens"
    )
    # Materialize the generated ids with the rows so they stay stable if a downstream task is retried.
    indexed = scratch.store(
        normalized.select(
            *other_cols, tokens, monotonically_increasing_id().alias("document")
        )
    )
    is_content = col("word").rlike(_WORD_PATTERN) & ~col("word").isin(stop_words)
    words = scratch.store(vocabulary(indexed, 1).filter(is_content))
    readings = scratch.store(get_word_readings(words, model))
    lemma = array_min("readings.lemma")
    unambiguous = readings.filter(lemma == array_max("readings.lemma")).select(
        "word", lemma.alias("lemma")
    )
    most_frequent = (
        unambiguous.join(words, "word")
        .orderBy(desc("occurrences"), "word")
        .limit(max_broadcast)
    )
    lookup = broadcast(scratch.store(most_frequent.select("word", "lemma")))

    positions = indexed.select("document", posexplode("tokens").alias("pos", "word"))
    token_contexts = indexed.select(
        "document", posexplode(arrays_zip(*_with_neighbours(col("tokens"))))
    )
    unmatched = (
        token_contexts.select("document", "pos", "col.*")
        .filter(is_content)
        .join(lookup, "word", "left_anti")
    )
    parts = positions.join(lookup, "word"), _disambiguate_lemmas(
        unmatched.join(readings, "word"), model.contexts
    )
    resolved = union_all(
        [
            part.select("document", struct("pos", "lemma").alias("picked"))
            for part in parts
        ]
    )
    lemmas = resolved.groupBy("document").agg(
        sort_array(collect_list("picked"))["lemma"].alias("lemmas")
    )
    return indexed.join(lemmas, "document", "left").select(
        *other_cols, coalesce("lemmas", array()).alias("tokens")
    )
