"""Language identification of web pages by Bayesian fusion of four kinds of evidence.

``P(language | page)`` is proportional to the product of

* the likelihood of the visible text under per-language byte-trigram models,
* the likelihood of the language declared in the HTML, estimated from how often declarations agree with the text, and
* a URL prior: the language distribution of the host's other pages, smoothed towards that of the domain's other hosts,
  then the suffix's other domains, and finally the suffix's country language and the global distribution.

Each level uses leave-one-out counts, so no page is counted twice. As in a hierarchical Dirichlet process, the weight
that a host or domain contributes to its parent (the ``voice`` column) grows only logarithmically with its size, so one
large site cannot dominate the prior of the others. The text likelihood dominates when the text is unambiguous; the
other signals mainly affect short pages.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    log1p,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    trim,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from citeloom.llm.frames import apply_chunked_udf, sum_counts
from citeloom.llm.texts import iter_text_chunks, to_text_buffer
from citeloom.operators.scaling import collect_bounded, skew_join, with_computed
from citeloom.workspace import Scratch

MAX_LANGUAGES = 256
UNDETERMINED = "und"
SMOOTHING_PAGES = 4.0

# Primary language of selected country-code TLDs.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_COUNTRY_SHARE = 0.7
_DECLARATIONS_RIGHT = 9.0
_DECLARATIONS_WRONG = 1.0
_TRIGRAM_BITS = 16
_TRIGRAM_SMOOTHING = 0.01
_MAX_TRIGRAMS_PER_BYTE = 3
_LETTERS = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0 for byte in range(256)
).lower()
_LEVELS = ["suffix", "domain", "host"]

_HIDDEN_HTML_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside|noscript|template)\b.*?(?:</\1\s*>|\z)"
_TAG_OR_ENTITY = r"<[^<>]*+>|&#?\w{1,10};"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


class TextModel(NamedTuple):
    """Log probabilities of hashed byte trigrams, indexed as ``log_chances[language, bucket]``."""

    languages: Sequence[str]
    log_chances: np.ndarray


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter byte, and each text's offset into the buckets."""
    data, text_offsets = to_text_buffer(texts)
    letters = np.frombuffer(data.tobytes().translate(_LETTERS), np.uint8)
    prev_bytes, next_bytes = (
        np.append(shifted, np.uint8(0))
        for shifted in (np.roll(letters, 1), np.roll(letters, -1))
    )
    prev_bytes[text_offsets] = next_bytes[text_offsets - 1] = 0
    letter_idx = np.flatnonzero(letters != 0)
    trigrams = (
        prev_bytes[:-1].astype(np.uint32) << 16
        | letters.astype(np.uint32) << 8
        | next_bytes[:-1]
    )
    return (trigrams * np.uint32(0x9E3779B1) >> 32 - _TRIGRAM_BITS)[letter_idx].astype(
        np.intp
    ), np.searchsorted(letter_idx, text_offsets)


def fit_text_model(
    documents: DataFrame, max_languages: int = MAX_LANGUAGES
) -> TextModel:
    """Fit per-language trigram models on ``documents(lang, text)``, ignoring rows with a null or blank label.

    Raises an error if there are more than ``max_languages`` distinct labels. If there are none, the model's only
    language is ``und``.
    """
    labelled_df = documents.select(lower(trim("lang")).alias("lang"), "text").filter(
        "lang <> ''"
    )
    language_rows = collect_bounded(
        labelled_df.select("lang").distinct(), max_languages, "languages"
    )
    languages = sorted(row.lang for row in language_rows) or [UNDETERMINED]

    def count_trigrams(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in iter_text_chunks([batch]):
            buckets, text_offsets = _trigram_buckets(chunk["text"])
            lang_idx = (
                pc.index_in(chunk["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.intp)
            )
            np.add.at(
                counts.ravel(),
                buckets + np.repeat(lang_idx << _TRIGRAM_BITS, np.diff(text_offsets)),
                1,
            )

    counts = sum_counts(
        labelled_df, count_trigrams, (len(languages), 1 << _TRIGRAM_BITS)
    )
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        languages,
        np.log(frequencies + _TRIGRAM_SMOOTHING / counts.shape[1]).astype(np.float32),
    )


def text_likelihoods(spark: SparkSession, text: Column, model: TextModel) -> Column:
    """Return the text's likelihood under each language, normalized to sum to one, or null if it has no letters."""
    log_probs_bc = spark.sparkContext.broadcast(model.log_chances)

    def compute_likelihoods(chunk: pa.RecordBatch) -> pa.Array:
        buckets, text_offsets = _trigram_buckets(chunk["text"])
        has_letters = np.diff(text_offsets) > 0
        log_likelihoods = np.zeros((len(chunk), len(log_probs_bc.value)))
        for lang_idx, log_probs in enumerate(log_probs_bc.value):
            log_likelihoods[has_letters, lang_idx] = np.add.reduceat(
                log_probs[buckets], text_offsets[:-1][has_letters], dtype=np.float64
            )
        # Correct for overlapping trigrams, which count each byte three times.
        likelihoods = np.exp(
            (log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
            / _MAX_TRIGRAMS_PER_BYTE
        )
        likelihoods /= likelihoods.sum(axis=1, keepdims=True)
        list_offsets = np.arange(len(chunk) + 1) * log_likelihoods.shape[1]
        return pa.ListArray.from_arrays(
            list_offsets, likelihoods.ravel(), mask=pa.array(~has_letters)
        )

    return apply_chunked_udf(compute_likelihoods, "array<double>", text=text)


def extract_visible_text(html: Column) -> Column:
    """Strip tags, comments, scripts, styles, navigation and footers from the HTML."""
    return regexp_replace(
        regexp_replace(html, _HIDDEN_HTML_PATTERN, " "), _TAG_OR_ENTITY, " "
    )


def extract_declared_language(html: Column) -> Column:
    """Return the lowercase primary language subtag of the ``html`` tag or content-language ``meta`` tag, or null."""
    return lower(
        coalesce(
            *(
                nullif(regexp_extract(html, pattern, 1), lit(""))
                for pattern in _LANGUAGE_DECLARATION_PATTERNS
            )
        )
    )


def _extract_page_features(pages: DataFrame, model: TextModel) -> DataFrame:
    with_host_df = pages.select(
        "page_id",
        "html",
        regexp_extract(lower(concat_ws("", "url")), _HOST_PATTERN, 1).alias("host"),
    )
    return with_host_df.select(
        "page_id",
        "host",
        regexp_extract("host", _DOMAIN_PATTERN, 1).alias("domain"),
        substring_index("host", ".", -1).alias("suffix"),
        extract_declared_language(col("html")).alias("declared"),
        text_likelihoods(
            pages.sparkSession, extract_visible_text(col("html")), model
        ).alias("voice"),
    )


def _sum_votes(
    df: DataFrame, group_keys: Sequence[str], num_languages: int
) -> DataFrame:
    sums = [
        zeroifnull(F.sum(col("voice")[lang_idx])) for lang_idx in range(num_languages)
    ]
    return df.groupBy(*group_keys).agg(array(*sums).alias("votes"))


def _scale_weights(
    df: DataFrame,
    output_col: str,
    weights: Column,
    target_total_fn: Callable[[Column], Column | int],
) -> DataFrame:
    total = aggregate(output_col, lit(0.0), lambda acc, weight: acc + weight)
    with_total_df = with_computed(
        with_computed(df, output_col, weights), "_total", total
    )
    factor = zeroifnull(try_divide(lit(target_total_fn(col("_total"))), "_total"))
    return with_total_df.withColumn(
        output_col, transform(output_col, lambda weight: weight * factor)
    ).drop("_total")


def _normalize_weights(df: DataFrame, output_col: str, weights: Column) -> DataFrame:
    return _scale_weights(df, output_col, weights, lambda _: 1)


def _aggregate_parent_votes(
    child_df: DataFrame, group_keys: Sequence[str], num_languages: int, smoothing: float
) -> DataFrame:
    """Sum each group's child weights into ``votes`` and add the group's own log-damped weight as ``voice``."""
    parent_df = _sum_votes(child_df, group_keys, num_languages)
    return _scale_weights(
        parent_df,
        "voice",
        col("votes"),
        lambda total: smoothing * log1p(total / smoothing),
    )


def _inherit_prior(
    child_df: DataFrame,
    parent_df: DataFrame,
    join_keys: Sequence[str],
    smoothing: float,
) -> DataFrame:
    """Add a leave-one-out ``prior`` to each child: its siblings' votes, smoothed towards the parent's prior."""
    parent_stats_df = parent_df.select(
        *join_keys,
        col("votes").alias("family_votes"),
        col("prior").alias("family_prior"),
    )
    sibling_votes = transform(
        "family_votes", lambda votes, i: votes - zeroifnull(get("voice", i))
    )
    weights = zip_with(
        sibling_votes,
        "family_prior",
        lambda votes, prior: greatest(votes, lit(0)) + smoothing * prior,
    )
    return _normalize_weights(
        skew_join(child_df, parent_stats_df, join_keys), "prior", weights
    ).drop("family_votes", "family_prior")


def _compute_host_priors(
    hosts_df: DataFrame,
    languages: Sequence[str],
    global_prior: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Return the per-host votes with a ``prior`` derived from each host's domain and suffix."""
    suffix_prior = lit(global_prior.tolist())
    for lang_idx, language in enumerate(languages):
        if suffixes := [
            suffix
            for suffix, suffix_lang in SUFFIX_LANGUAGES.items()
            if suffix_lang == language
        ]:
            country_prior = (
                1 - _COUNTRY_SHARE
            ) * global_prior + _COUNTRY_SHARE * np.eye(len(languages))[lang_idx]
            suffix_prior = when(
                col("suffix").isin(suffixes), lit(country_prior.tolist())
            ).otherwise(suffix_prior)
    domains_df = _aggregate_parent_votes(
        hosts_df, _LEVELS[:2], len(languages), smoothing
    )
    suffixes = _sum_votes(domains_df, _LEVELS[:1], len(languages)).withColumn(
        "prior", suffix_prior
    )
    return _inherit_prior(
        hosts_df,
        _inherit_prior(domains_df, suffixes, _LEVELS[:1], smoothing),
        _LEVELS[:2],
        smoothing,
    )


def _declaration_likelihoods(votes: np.ndarray) -> np.ndarray:
    """Estimate ``P(declared | language)`` from ``votes[declared, language]``.

    Row 0 represents a missing or unknown declaration and is uninformative.
    """
    error_pseudocount = _DECLARATIONS_WRONG / votes.shape[1]
    smoothed = (
        votes[1:] + error_pseudocount + _DECLARATIONS_RIGHT * np.eye(votes.shape[1])
    )
    return np.vstack([np.ones(votes.shape[1]), smoothed / smoothed.sum(axis=0)])


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing_pages: float = SMOOTHING_PAGES
) -> DataFrame:
    """Predict the language of every row of ``pages(page_id, url, html)``.

    Returns ``(page_id, host, declared_lang, text_lang, lang, confidence)``. ``lang`` is the most probable of the
    model's languages, ``confidence`` is its posterior probability, and ``text_lang`` is the text-only prediction.
    ``smoothing_pages`` is the weight of a parent's prior, as a pseudocount of pages. Ties are broken alphabetically.

    Pages are never truncated. If the HTML is null or has no visible letters, ``text_lang`` is null and the prediction
    uses the remaining evidence. If ``url`` is null or has no host, ``host`` is null and the global prior is used.
    Declared languages unknown to the model are ignored. Duplicate rows and rows with a null id are all counted. Other
    columns are not read.
    """
    languages = lit(list(model.languages))
    num_languages = len(model.languages)
    declaration_idx = zeroifnull(array_position(languages, col("declared"))).cast("int")
    with Scratch(pages.sparkSession, "language-id") as scratch:
        features_df = scratch.keep(_extract_page_features(pages, model)).withColumn(
            "declaration", declaration_idx
        )
        votes = np.zeros((num_languages + 1, num_languages))
        for row in _sum_votes(features_df, ["declaration"], num_languages).collect():
            votes[row.declaration] = row.votes
        global_prior = (votes.sum(axis=0) + 1) / (votes.sum() + num_languages)
        page_weights_df = features_df.withColumn(
            "voice", when(col("host") != "", col("voice"))
        )
        hosts_df = scratch.store(
            _aggregate_parent_votes(
                page_weights_df, _LEVELS, num_languages, smoothing_pages
            )
        )
        hosts_df = scratch.keep(
            _compute_host_priors(
                hosts_df, model.languages, global_prior, smoothing_pages
            )
        )

    declaration_probs = lit(_declaration_likelihoods(votes).tolist())[
        col("declaration")
    ]
    joint_probs = transform(
        "prior",
        lambda prior, i: prior
        * declaration_probs[i]
        * coalesce(get("voice", i), lit(1)),
    )
    posterior_df = _normalize_weights(
        _inherit_prior(features_df, hosts_df, ["host"], smoothing_pages),
        "posterior",
        joint_probs,
    )

    def argmax_language(probs_col: str) -> Column:
        return get(
            languages, array_position(probs_col, array_max(probs_col)).cast("int") - 1
        )

    return posterior_df.select(
        "page_id",
        nullif("host", lit("")).alias("host"),
        col("declared").alias("declared_lang"),
        argmax_language("voice").alias("text_lang"),
        argmax_language("posterior").alias("lang"),
        array_max("posterior").alias("confidence"),
    )
