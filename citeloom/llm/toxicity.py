"""Toxicity scoring based on fuzzy lexicon matching and the context of each hit.

Each word is matched against the lexicon by :mod:`citeloom.llm.lexicon_trie`. Hits are downweighted inside quotation
marks or after reporting or negation words, and upweighted near second-person words. Logistic regression converts a
document's hit total, peak and density into a probability.

The lexicon is learned from term counts over labelled documents, so no language-specific word lists are needed. The
same counts identify fuzzy matches that are ordinary words, such as "closer" for "loser".
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    exp,
    expr,
    length,
    lit,
    log,
    make_valid_utf8,
    sqrt,
    xxhash64,
    zeroifnull,
)

from citeloom.llm.frames import AliasedFrame, apply_chunked_udf
from citeloom.llm.lexicon_trie import (
    MAX_EDITS,
    MAX_TERM_LETTERS,
    NO_TERM,
    STEM_WILDCARD,
    LexiconTrie,
)
from citeloom.llm.texts import (
    WordSpans,
    byte_class,
    expand_to_indices,
    find_words,
    in_class,
    iter_text_chunks,
    extract_byte_ranges,
    to_text_buffer,
)
from citeloom.operators.scaling import deal_out
from citeloom.workspace import Scratch

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 5_000
MAX_ORDINARY_WORDS = 50_000
THRESHOLD = 0.5

# Common English insults, included in the lexicon even without labels.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dickhead",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "loser",
    "moron",
    "scumbag",
    "stupid",
)
# Context cues in English, German, French and Spanish: second-person words, and reporting or negation words.
SECOND_PERSON_WORDS = (
    "you",
    "your",
    "yourself",
    "du",
    "dich",
    "dein",
    "deine",
    "tu",
    "toi",
    "vous",
    "votre",
    "tú",
    "eres",
    "usted",
)
REPORTING_WORDS = (
    "called",
    "said",
    "says",
    "wrote",
    "quoted",
    "word",
    "term",
    "insult",
    "not",
    "never",
    "nannte",
    "sagte",
    "wort",
    "kein",
    "traité",
    "dit",
    "mot",
    "llamó",
    "dijo",
    "palabra",
)
CUE_WORDS, QUOTATION_WORDS, PEAK_WORDS = 4, 40, 50
ADDRESSED_WEIGHT = 1.5
REPORTED_WEIGHT = 0.4
QUOTED_WEIGHT = 0.3

_CHUNK_BYTES = 1 << 22
_WORD_BYTES = byte_class(lambda byte: byte > 0x7F or chr(byte).isalnum())
_OBFUSCATION_CHARS = byte_class(lambda byte: byte in b"!#$%*@|")
# Final UTF-8 bytes of the curly (prefix E2 80) and angle (prefix C2) double quotation marks.
_CURLY_QUOTES = (0x9C, 0x9D, 0x9E)
_ANGLE_QUOTES = (0xAB, 0xBB)
_STEM_LENGTHS = (5, 6, 7)
_MAX_USES_PER_DOCUMENT = 5
_MIN_TOXIC_DOCUMENTS = 2
_MIN_RATE_RATIO = 12.0
_MIN_SURPRISE = 8.0
_SEED_WEIGHT = 0.9
_WEIGHT_PER_EDIT = 0.85
_PRIOR_USES = 2
_DENSITY_PADDING_WORDS = 20
_PRIOR_COEFFICIENTS = (-4.0, 1.5, 1.5, 2.0)
_NEWTON_STEPS = 100


class ToxicityModel(NamedTuple):
    """Model parameters. ``weights[term, edits]`` is a hit's weight; ``ordinary`` words never count as fuzzy matches."""

    terms: Sequence[str]
    weights: np.ndarray
    ordinary: Sequence[str] = ()
    coefficients: Sequence[float] = _PRIOR_COEFFICIENTS


def build_lexicon_model(weights: dict[str, float] | None = None) -> ToxicityModel:
    """Build a model without labelled data from term weights between 0 and 1, defaulting to ``SEED_TERMS``."""
    weights = dict.fromkeys(SEED_TERMS, _SEED_WEIGHT) if weights is None else weights
    terms = sorted(weights, key=lambda term: (-weights[term], term))
    edit_decay = _WEIGHT_PER_EDIT ** np.arange(MAX_EDITS + 1)
    return ToxicityModel(terms, np.outer([weights[term] for term in terms], edit_decay))


class _Tokens(NamedTuple):
    """Dictionary-encoded lowercase words, plus each double quotation mark's byte offset, row and opening flag."""

    words: WordSpans
    vocabulary: pa.Array
    codes: np.ndarray
    marks: np.ndarray
    mark_rows: np.ndarray
    mark_opens: np.ndarray


def _tokenize(column: pa.Array) -> _Tokens:
    """Split texts into alphanumeric words, keeping obfuscation characters inside a word, as in ``id!ot``."""
    texts = to_text_buffer(pc.utf8_lower(column))
    data = np.append(texts.data, np.frombuffer(b"   ", np.uint8))
    word_mask = in_class(data, _WORD_BYTES)
    multibyte_starts = np.flatnonzero(data >= 0xC2)
    # The only non-ASCII word separators are general punctuation, Latin-1 symbols and emoji, matched by UTF-8 prefix.
    punctuation = multibyte_starts[
        (data[multibyte_starts] == 0xE2) & (data[multibyte_starts + 1] == 0x80)
    ]
    symbols = multibyte_starts[data[multibyte_starts] == 0xC2]
    emoji = multibyte_starts[
        (data[multibyte_starts] == 0xF0) & (data[multibyte_starts + 1] == 0x9F)
    ]
    for starts, size in ((punctuation, 3), (symbols, 2), (emoji, 4)):
        word_mask[starts[:, None] + np.arange(size)] = False
    obfuscation_pos = np.setdiff1d(
        np.flatnonzero(in_class(data, _OBFUSCATION_CHARS)),
        [texts.bounds, texts.bounds - 1],
        True,
    )
    word_mask[obfuscation_pos] = (
        word_mask[obfuscation_pos - 1] & word_mask[obfuscation_pos + 1]
    )

    curly, angled = punctuation + 2, symbols + 1
    unicode_quotes = [
        curly[np.isin(data[curly], _CURLY_QUOTES)],
        angled[np.isin(data[angled], _ANGLE_QUOTES)],
    ]
    quote_pos = np.sort(
        np.concatenate([np.flatnonzero(data == ord('"')), *unicode_quotes])
    )
    is_opening = (word_mask[quote_pos + 1] & ~np.isin(quote_pos + 1, texts.bounds)) | (
        data[quote_pos] == _ANGLE_QUOTES[0]
    )
    quote_rows = np.searchsorted(texts.bounds, quote_pos, "right") - 1
    words = find_words(texts, word_mask[: len(texts.data)])
    dict_encoded = extract_byte_ranges(
        texts.data, words.starts, words.ends
    ).dictionary_encode()
    return _Tokens(
        words,
        dict_encoded.dictionary.cast(pa.string()),
        dict_encoded.indices.to_numpy(),
        quote_pos,
        quote_rows,
        is_opening,
    )


def _context_weights(
    tokens: _Tokens, hits: np.ndarray, hit_rows: np.ndarray
) -> np.ndarray:
    """Weight each hit by the surrounding cue words and quotation marks within the same document."""
    doc_starts = tokens.words.bounds[hit_rows]
    doc_ends = tokens.words.bounds[hit_rows + 1]

    def has_cue(cues: Sequence[str], lookahead: int) -> np.ndarray:
        is_cue = pc.is_in(tokens.vocabulary, pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        window = np.clip(
            hits + np.arange(-CUE_WORDS, lookahead + 1)[:, None],
            doc_starts,
            doc_ends - 1,
        )
        return is_cue[tokens.codes[window]].any(axis=0)

    next_word = np.searchsorted(tokens.words.starts, tokens.marks)
    is_opening = tokens.mark_opens
    begins_quotation = (
        is_opening[:-1] & ~is_opening[1:] & (np.diff(tokens.mark_rows) == 0)
    )
    begins_quotation &= np.diff(next_word) <= QUOTATION_WORDS
    is_quoted = np.pad(begins_quotation, 1)[
        np.searchsorted(tokens.marks, tokens.words.starts[hits])
    ]
    weights = np.where(is_quoted, QUOTED_WEIGHT, 1.0) * np.where(
        has_cue(REPORTING_WORDS, 0), REPORTED_WEIGHT, 1.0
    )
    return np.where(
        (weights == 1) & has_cue(SECOND_PERSON_WORDS, CUE_WORDS),
        ADDRESSED_WEIGHT,
        weights,
    )


def _cumulative_word_counts(codes: np.ndarray, hit_rows: np.ndarray) -> np.ndarray:
    """Return the running count of each hit's word within its document, including the hit itself."""
    keys = hit_rows << 32 | codes
    order = np.argsort(keys, kind="stable")
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.arange(len(keys)) - np.searchsorted(keys[order], keys[order]) + 1
    return counts


def _extract_features(text: Column, model: ToxicityModel) -> Column:
    """Return a struct column with each text's logistic regression ``features``, hit count and mention count."""
    trie = LexiconTrie(model.terms)
    allowlist = pa.array(model.ordinary, pa.string())
    weights = np.vstack([model.weights, np.zeros(MAX_EDITS + 1)])

    def compute_features(chunk: pa.RecordBatch) -> pa.StructArray:
        tokens = _tokenize(chunk["text"])
        term_ids, edits = trie.match(tokens.vocabulary)
        term_ids[
            pc.is_in(tokens.vocabulary, allowlist).to_numpy(zero_copy_only=False)
        ] = NO_TERM
        hits = np.flatnonzero((term_ids != NO_TERM)[tokens.codes])
        hit_rows = np.searchsorted(tokens.words.bounds, hits, "right") - 1
        context_weights = _context_weights(tokens, hits, hit_rows)
        # Repeats decay exponentially: quickly for low-confidence words, slowly for high-confidence ones.
        hit_weights = weights[term_ids, edits][
            tokens.codes[hits]
        ] ** _cumulative_word_counts(tokens.codes[hits], hit_rows)
        # Fixed-point thousandths sum exactly, so a score does not depend on the other documents in the chunk.
        hit_scores = np.rint(1000 * hit_weights * context_weights)

        prefix_sums = np.append(0, np.cumsum(hit_scores))
        peak = np.zeros(len(chunk))
        window_end = np.searchsorted(
            hits, np.minimum(hits + PEAK_WORDS, tokens.words.bounds[hit_rows + 1])
        )
        np.maximum.at(peak, hit_rows, prefix_sums[window_end] - prefix_sums[:-1])
        total = np.bincount(hit_rows, hit_scores, len(chunk))
        density = 100 * total / (np.diff(tokens.words.bounds) + _DENSITY_PADDING_WORDS)
        features = np.log1p(np.column_stack([total, peak, density]) / 1000)
        counts = [
            np.bincount(rows, minlength=len(chunk))
            for rows in (hit_rows, hit_rows[context_weights < 1])
        ]
        feature_lists = pa.ListArray.from_arrays(
            np.arange(len(chunk) + 1) * features.shape[1], features.ravel()
        )
        return pa.StructArray.from_arrays(
            [feature_lists, *counts], ["features", "n_hits", "n_mentions"]
        )

    result_type = "struct<features:array<double>, n_hits:long, n_mentions:long>"
    return apply_chunked_udf(
        compute_features, result_type, _CHUNK_BYTES, text=make_valid_utf8(text)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count term frequency (capped per document) and document frequency of words and stems, by chunk and label."""
    for batch in batches:
        for is_toxic in (False, True):
            for chunk in iter_text_chunks(
                [batch.filter(pc.equal(batch["toxic"], is_toxic))], _CHUNK_BYTES
            ):
                tokens = _tokenize(chunk["text"])
                word_rows, _ = expand_to_indices(np.diff(tokens.words.bounds))
                for stem_length in (None, *_STEM_LENGTHS):
                    dict_encoded = pc.utf8_slice_codeunits(
                        tokens.vocabulary, 0, stem_length
                    ).dictionary_encode()
                    terms = dict_encoded.dictionary
                    codes = dict_encoded.indices.to_numpy().astype(np.int64)[
                        tokens.codes
                    ]
                    term_doc_keys, term_freqs = np.unique(
                        codes * len(chunk) + word_rows, return_counts=True
                    )
                    counts = {
                        "term": pc.binary_join_element_wise(
                            terms, STEM_WILDCARD if stem_length else "", ""
                        ),
                        "toxic": np.full(len(terms), is_toxic),
                        "uses": np.bincount(
                            term_doc_keys // len(chunk),
                            np.minimum(term_freqs, _MAX_USES_PER_DOCUMENT),
                        ).astype(np.int64),
                        "documents": np.bincount(term_doc_keys // len(chunk)),
                    }
                    yield pa.record_batch(counts).filter(
                        pc.greater_equal(pc.utf8_length(terms), stem_length or 0)
                    )


def _aggregate_term_counts(sample: DataFrame) -> DataFrame:
    partial_counts = sample.mapInArrow(
        _count_terms, "term string, toxic boolean, uses long, documents long"
    )
    return partial_counts.groupBy("term").agg(
        expr("sum(if(toxic, uses, 0)) AS toxic_uses"),
        expr("sum(if(toxic, 0, uses)) AS clean_uses"),
        expr("sum(if(toxic, documents, 0)) AS toxic_documents"),
    )


def _learn_terms(
    term_counts: DataFrame, word_counts: DataFrame, seeds: Sequence[str], max_terms: int
) -> dict[str, float]:
    """Return weights for the seed terms and for words and stems significantly overrepresented in toxic documents."""
    toxic_uses = col("toxic_uses")
    clean_uses = col("clean_uses")
    toxic_total, clean_total = word_counts.agg(
        F.sum(toxic_uses), F.sum(clean_uses)
    ).first()
    weights = dict.fromkeys(seeds, _SEED_WEIGHT)
    seed_counts = term_counts.filter(col("term").isin(list(seeds)))
    weights.update(
        seed_counts.select(
            "term",
            (toxic_uses + _PRIOR_USES * _SEED_WEIGHT)
            / (toxic_uses + clean_uses + _PRIOR_USES),
        ).collect()
    )
    if not toxic_total or not clean_total:
        return weights

    # Repeats within a document are weak evidence, so use the geometric mean of term and document frequency.
    base_rate = toxic_total / (toxic_total + clean_total)
    effective_count = sqrt(toxic_uses * col("toxic_documents"))
    precision = effective_count / (effective_count + clean_uses)
    log_likelihood_ratio = effective_count * log(precision / base_rate) + zeroifnull(
        clean_uses * log((1 - precision) / (1 - base_rate))
    )
    significant_terms = term_counts.filter(
        (col("toxic_documents") >= _MIN_TOXIC_DOCUMENTS)
        & (toxic_uses / toxic_total >= _MIN_RATE_RATIO * clean_uses / clean_total)
        & (length("term") <= MAX_TERM_LETTERS)
        & (log_likelihood_ratio >= _MIN_SURPRISE)
    )
    top_terms = (
        significant_terms.orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
        .collect()
    )

    # Drop stems dominated by a single word, as they only add false positives, such as "worth" from "worthless".
    max_word_count_by_stem = {}
    for row in sorted(top_terms, key=lambda row: row.toxic_uses):
        if not row.term.endswith(STEM_WILDCARD):
            max_word_count_by_stem.update(
                {
                    row.term[:stem_length] + STEM_WILDCARD: row.toxic_uses
                    for stem_length in _STEM_LENGTHS
                }
            )
    selected_terms = [
        row
        for row in top_terms
        if row.toxic_uses >= 1.5 * max_word_count_by_stem.get(row.term, 0)
    ]
    return {
        row.term: (row.toxic_uses / (row.toxic_uses + row.clean_uses + 1)) ** 2
        for row in selected_terms
    } | weights


def _learn_misspellings(model: ToxicityModel, word_counts: DataFrame) -> ToxicityModel:
    """Allowlist fuzzy matches found mostly in clean documents, and reweight the rest by their counts per label."""
    trie = LexiconTrie(model.terms)

    def find_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_ids, edits = trie.match(batch["term"])
            matched = batch.append_column("near", pa.array(term_ids)).append_column(
                "edits", pa.array(edits)
            )
            yield matched.filter((term_ids != NO_TERM) & (edits > 0))

    variants = word_counts.mapInArrow(
        find_fuzzy_matches, f"{word_counts.schema.toDDL()}, near long, edits long"
    )
    is_benign = col("clean_uses") > col("toxic_uses") + 1
    allowlist = (
        variants.filter(is_benign)
        .orderBy(desc("clean_uses"), "term")
        .limit(MAX_ORDINARY_WORDS)
    )
    variant_counts = (
        variants.filter(~is_benign)
        .groupBy("near", "edits")
        .agg(F.sum("toxic_uses"), F.sum("clean_uses"))
    )
    weights = model.weights.copy()
    for term_id, edits, toxic_uses, clean_uses in variant_counts.collect():
        weights[term_id, edits] = (
            toxic_uses + _PRIOR_USES * weights[term_id, edits]
        ) / (toxic_uses + clean_uses + _PRIOR_USES)
    return model._replace(
        weights=weights, ordinary=[row.term for row in allowlist.collect()]
    )


def _fit_coefficients(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression with a unit-variance Gaussian prior centered on the default coefficients."""
    design_matrix = np.column_stack([np.ones(len(labels)), features])
    prior = np.array(_PRIOR_COEFFICIENTS)
    coefficients = prior
    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(design_matrix @ coefficients / 2)) / 2
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probabilities) + prior - coefficients
        )
        coefficients = coefficients + step / max(1, np.linalg.norm(step))
    return coefficients.round(6).tolist()


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seeds: Sequence[str] = SEED_TERMS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit the lexicon and coefficients on ``labels(doc_id, toxic)`` and the corresponding document texts.

    At most ``max_training_rows`` labels are sampled by hash, and at most ``max_terms`` terms are learned. Label rows
    with nulls are dropped, a document is toxic if any of its labels is, and texts are deduplicated per label. Unless
    both classes are present, the lexicon contains only ``seeds``.
    """
    spark = documents.sparkSession
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_training_rows
    )
    sample = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = sample.select(make_valid_utf8("text").alias("text"), "toxic")
    with Scratch(spark, "toxicity") as scratch:
        sample = scratch.store(deal_out(sample.distinct()))
        term_counts = scratch.store(_aggregate_term_counts(sample))
        word_counts = term_counts.filter(~col("term").endswith(STEM_WILDCARD))
        model = _learn_misspellings(
            build_lexicon_model(
                _learn_terms(term_counts, word_counts, seeds, max_terms)
            ),
            word_counts,
        )
        training_data = sample.select(
            _extract_features(col("text"), model)["features"].alias("features"), "toxic"
        ).toArrow()
    features = (
        pc.list_flatten(training_data["features"])
        .to_numpy()
        .reshape(-1, len(_PRIOR_COEFFICIENTS) - 1)
    )
    return model._replace(
        coefficients=_fit_coefficients(
            features, training_data["toxic"].to_numpy().astype(float)
        )
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that ``text`` is toxic), ``n_hits`` and ``n_mentions`` to every row.

    Mentions are the hits that are quoted, reported or negated. Scores depend only on the text, so identical texts score
    the same. Texts are never truncated, and a null or empty text scores the same as any text without hits. Other
    columns pass through unless an output column has the same name.
    """
    aliased = AliasedFrame(documents)
    with_evidence, score = _compute_scores(aliased, model)
    return aliased.restore(
        with_evidence,
        score=score,
        n_hits=col("evidence.n_hits"),
        n_mentions=col("evidence.n_mentions"),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose :func:`score_toxicity` score is below ``threshold``, preserving all columns."""
    aliased = AliasedFrame(documents)
    with_evidence, score = _compute_scores(aliased, model)
    return aliased.restore(with_evidence.filter(score < threshold))


def _compute_scores(
    documents: AliasedFrame, model: ToxicityModel
) -> tuple[DataFrame, Column]:
    intercept, *slopes = model.coefficients
    log_odds = sum(
        (slope * col("evidence.features")[i] for i, slope in enumerate(slopes)),
        lit(intercept),
    )
    return documents.rows.withColumn(
        "evidence", _extract_features(documents["text"], model)
    ), 1 / (1 + exp(-log_odds))
