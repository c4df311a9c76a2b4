"""Tokenize text into lowercase lemmas and remove stop words, using a lexicon table.

The lexicon has one row per ``form`` with its ``kind`` and ``replacement``. The steps, in order:

1. Replace each ``letter`` form, a single character, with its ASCII equivalent.
2. Lowercase A-Z, and expand each maximal run of a-z, 0-9 and apostrophes that matches a ``contraction``.
3. Extract maximal runs of a-z and 0-9 as words, excluding single letters and runs that contain a digit.
4. Drop ``stop`` forms.
5. Replace ``lemma`` forms with their base form, non-recursively.

Each step is a separate function below, using built-in expressions and joins that scale to a lexicon of any size.
:class:`Tokenizer` runs them all. If the lexicon fits in memory, it does so in one pass without a shuffle, using a
hash table in each task; Spark's own map lookup would scan the whole lexicon for every word.
"""

import json
import re
import string
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    from_json,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from citeloom.functions.characters import lower_ascii
from citeloom.functions.numbers import fingerprint
from citeloom.functions.publications import build_document_text
from citeloom.operators.cleaning import filter_language
from citeloom.operators.relational import fill_nulls
from citeloom.operators.scaling import (
    arrow_if_small,
    collect_bounded,
    skew_join,
    with_computed,
)

MAX_LEXICON_IN_MEMORY = 1_000_000
MAX_FORMS_IN_PATTERN = 2_000
TOKEN_CACHE_SIZE = 1 << 18
TEXT_BATCH_SIZE = 1_024

_WORD_CHAR_PATTERN = "[a-z0-9']"
_WORD_PATTERN = "(?<![a-z0-9])[a-z]{2,}+(?![0-9])"

# SQL function template for one step: split the text, join its parts to lexicon entries of the given kinds, keep order.
_SQL_STEP = """
CREATE OR REPLACE TEMPORARY FUNCTION {function}(text STRING) RETURNS ARRAY<STRING> RETURN coalesce((
    SELECT sort_array(collect_list(struct(place, coalesce(replacement, part) AS part))).part
    FROM posexplode(regexp_extract_all(text, "{pattern}", 0)) AS parts(place, part)
    LEFT JOIN (SELECT * FROM {lexicon} WHERE kind IN ({kinds}) AND form RLIKE "^(?:{forms})$") ON form = part
    WHERE kind IS DISTINCT FROM 'stop'), array())"""
_SQL_STEPS = {
    "letters": {"pattern": "(?s).", "forms": "(?s).", "kinds": "'letter'"},
    "runs": {
        "pattern": f"{_WORD_CHAR_PATTERN}+|[^{_WORD_CHAR_PATTERN}]+",
        "forms": f"{_WORD_CHAR_PATTERN}+",
        "kinds": "'contraction'",
    },
    "words": {"pattern": _WORD_PATTERN, "forms": "[a-z]+", "kinds": "'stop', 'lemma'"},
}


def _forms(lexicon: DataFrame, kind: str) -> DataFrame:
    return lexicon.filter(col("kind") == kind).select("form", "replacement")


def _replace_matches(
    text: Column, pattern: str, replacements: Mapping[str, str]
) -> Column:
    """Replace every match of ``pattern`` that has an entry in ``replacements``, in a single pass over ``text``."""
    if not replacements:
        return text
    lookup = from_json(lit(json.dumps(replacements)), "map<string, string>")
    unmatched = split(text, pattern)
    matches = regexp_extract_all(text, lit(pattern), 0)
    parts = zip_with(
        unmatched,
        matches,
        lambda prefix, match: concat_ws("", prefix, coalesce(lookup[match], match)),
    )
    return array_join(parts, "")


def _rewrite_elements(
    df: DataFrame, column: str, forms: DataFrame, rewrite_expr: Column
) -> DataFrame:
    """Replace each array element with ``rewrite_expr``, an expression over its ``form`` and nullable ``replacement``.

    Null results are dropped. Arrays are deduplicated first, and a skew join spreads frequent words across tasks.
    """
    keyed = df.withColumn("_list", fingerprint(column))
    unique_arrays = keyed.select("_list", column).distinct()
    rewritten = (
        skew_join(
            unique_arrays.select(
                "_list", posexplode_outer(column).alias("place", "form")
            ),
            forms,
            "form",
            "left",
        )
        .groupBy("_list")
        .agg(
            sort_array(
                collect_list(struct("place", rewrite_expr.alias("element")))
            ).alias("_elements")
        )
    )
    joined = skew_join(keyed, rewritten, "_list")
    return joined.withColumn(column, array_compact("_elements.element")).select(
        *df.columns
    )


def fold_accents(df: DataFrame, column: str, lexicon: DataFrame) -> DataFrame:
    """Replace the lexicon's letters in a text column with their ASCII equivalents; other characters are unchanged."""
    single_char_forms = _forms(lexicon, "letter").filter(length("form") == 1)
    letters = dict(collect_bounded(single_char_forms, sys.maxunicode + 1, "letters"))
    escaped_ascii = "".join(
        f"\\x{ord(letter):02x}" for letter in letters if letter.isascii()
    )
    return with_computed(
        df,
        column,
        _replace_matches(col(column), rf"[\P{{ASCII}}{escaped_ascii}]", letters),
    )


def expand_contractions(
    df: DataFrame,
    column: str,
    lexicon: DataFrame,
    max_forms: int = MAX_FORMS_IN_PATTERN,
) -> DataFrame:
    """Lowercase A-Z in a text column and expand the lexicon's contractions, matching whole words only."""
    contractions = _forms(lexicon, "contraction").filter(
        col("form").rlike(rf"\A{_WORD_CHAR_PATTERN}+\z")
    )
    lowercased = with_computed(df, column, lower_ascii(col(column)))
    collected = arrow_if_small(contractions, max_forms)
    if collected is not None:
        forms = dict(zip(*collected.to_pydict().values()))
        pattern = (
            f"(?<!{_WORD_CHAR_PATTERN})(?:{'|'.join(forms)})(?!{_WORD_CHAR_PATTERN})"
        )
        return with_computed(
            lowercased, column, _replace_matches(col(column), pattern, forms)
        )
    segmented = lowercased.withColumn(
        "_runs", regexp_extract_all(column, lit(f"(?s){_WORD_CHAR_PATTERN}+|."), 0)
    )
    expanded = _rewrite_elements(
        segmented, "_runs", contractions, coalesce("replacement", "form")
    )
    return expanded.withColumn(
        column, when(col(column).isNotNull(), concat_ws("", "_runs"))
    ).drop("_runs")


def split_tokens(df: DataFrame, column: str) -> DataFrame:
    """Split a text column into alphabetic words of two or more letters: ``3GIO.`` yields no token, not ``gio``."""
    text = lower_ascii(coalesce(column, lit("")))
    return df.withColumn(column, regexp_extract_all(text, lit(_WORD_PATTERN), 0))


def remove_stop_words(df: DataFrame, column: str, lexicon: DataFrame) -> DataFrame:
    """Remove the lexicon's stop words from an array column, preserving the order and duplicates of other words."""
    non_stop_word = when(col("replacement").isNull(), col("form"))
    return _rewrite_elements(df, column, _forms(lexicon, "stop"), non_stop_word)


def lemmatize(df: DataFrame, column: str, lexicon: DataFrame) -> DataFrame:
    """Replace the lexicon's inflected forms in an array column with their lemmas; other words are unchanged."""
    return _rewrite_elements(
        df, column, _forms(lexicon, "lemma"), coalesce("replacement", "form")
    )


def _slice_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split batches into small slices, since segments and tokens use many times more memory than the input texts."""
    return (
        texts.slice(start, TEXT_BATCH_SIZE)
        for texts in batches
        for start in range(0, len(texts), TEXT_BATCH_SIZE)
    )


class _InMemoryTokenizer:
    """Tokenization steps for a short text segment, with the lexicon held in hash tables."""

    def __init__(self, entries: pa.Table) -> None:
        by_kind: dict[str, dict[str, str]] = defaultdict(dict)
        for kind, form, replacement in zip(
            *(column.to_numpy() for column in entries.columns)
        ):
            by_kind[kind][form] = replacement
        self.letters = {
            ord(form): replacement
            for form, replacement in by_kind["letter"].items()
            if len(form) == 1
        }
        self.contractions = by_kind["contraction"]
        self.stop_words = by_kind["stop"]
        self.lemmas = by_kind["lemma"]
        self.runs = re.compile(f"({_WORD_CHAR_PATTERN}+)")
        self.words = re.compile(_WORD_PATTERN)

    def folded(self, text: str) -> str:
        return text.translate(self.letters)

    def expanded(self, text: str) -> str:
        parts = self.runs.split(self.folded(text).encode().lower().decode())
        parts[1::2] = [self.contractions.get(word, word) for word in parts[1::2]]
        return "".join(parts)

    def tokens(self, text: str) -> list[str]:
        words = self.words.findall(self.expanded(text))
        return [
            self.lemmas.get(word, word) for word in words if word not in self.stop_words
        ]

    def per_piece(
        self, step: Callable[[str], object], return_type: pa.DataType
    ) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that applies ``step`` to each space-delimited segment in a batch of texts.

        No step matches across a space unless the lexicon also replaces spaces, in which case texts are not split.
        Otherwise, Arrow splits the texts and each distinct segment is processed only once.
        """
        cached_step = lru_cache(TOKEN_CACHE_SIZE)(step)
        max_splits = 0 if ord(" ") in self.letters else None

        def apply_step(texts: pa.Array) -> pa.ListArray:
            segments = pc.split_pattern(texts.fill_null(""), " ", max_splits=max_splits)
            encoded = segments.flatten().dictionary_encode()
            results = pa.array(
                map(cached_step, encoded.dictionary.to_numpy(zero_copy_only=False)),
                return_type,
            )
            return pa.ListArray.from_arrays(
                segments.offsets, results.take(encoded.indices)
            )

        return apply_step


class Tokenizer:
    """The five-step tokenization pipeline for one lexicon. Use the same tokenizer for a corpus and its queries."""

    def __init__(
        self, lexicon: DataFrame, max_in_memory: int = MAX_LEXICON_IN_MEMORY
    ) -> None:
        self.lexicon = lexicon
        self.max_in_memory = max_in_memory

    def normalize(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``folded`` and ``expanded``: the text after steps 1 and 2, respectively. Null is treated as empty."""
        broadcast_lexicon = self._shared_entries
        if broadcast_lexicon is None:
            folded = fold_accents(
                df.withColumn("folded", coalesce(column, lit(""))),
                "folded",
                self.lexicon,
            )
            return expand_contractions(
                folded.withColumn("expanded", col("folded")), "expanded", self.lexicon
            )

        def normalize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _InMemoryTokenizer(broadcast_lexicon.value)
            steps = [
                tokenizer.per_piece(step, pa.string())
                for step in (tokenizer.folded, tokenizer.expanded)
            ]
            for texts in _slice_batches(batches):
                arrays = [pc.binary_join(step(texts), " ") for step in steps]
                yield pa.StructArray.from_arrays(arrays, ["folded", "expanded"])

        normalized = arrow_udf(normalize, "struct<folded string, expanded string>")(
            column
        )
        return df.withColumn("_forms", normalized).select(*df.columns, "_forms.*")

    def tokenize(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``tokens``: the lemmas of a text column in order, including duplicates. Null yields an empty array."""
        if self._shared_entries is not None:
            return df.withColumn("tokens", self._one_pass()(column))
        return (
            df.withColumn("tokens", col(column))
            .transform(fold_accents, "tokens", self.lexicon)
            .transform(expand_contractions, "tokens", self.lexicon)
            .transform(split_tokens, "tokens")
            .transform(remove_stop_words, "tokens", self.lexicon)
            .transform(lemmatize, "tokens", self.lexicon)
        )

    def register_sql_function(self, name: str = "tokenize") -> None:
        """Register ``name(text)`` for use from SQL in the lexicon's session.

        If the lexicon does not fit in memory, the function is defined with SQL subqueries, which Spark plans as joins.
        """
        spark = self.lexicon.sparkSession
        if self._shared_entries is not None:
            spark.udf.register(name, self._one_pass())
            return
        self.lexicon.createOrReplaceTempView(f"{name}_lexicon")
        text_sql = "text"
        for step, template_args in _SQL_STEPS.items():
            spark.sql(
                _SQL_STEP.format(
                    function=f"{name}_{step}",
                    lexicon=f"{name}_lexicon",
                    **template_args,
                )
            )
            step_sql = f"{name}_{step}({text_sql})"
            text_sql = f"translate(array_join({step_sql}, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS ARRAY<STRING> RETURN {step_sql}"
        )

    @cached_property
    def _shared_entries(self) -> Broadcast | None:
        entries = arrow_if_small(
            self.lexicon.select("kind", "form", "replacement"), self.max_in_memory
        )
        return (
            None
            if entries is None
            else self.lexicon.sparkSession.sparkContext.broadcast(entries)
        )

    def _one_pass(self) -> Callable[[Column | str], Column]:
        broadcast_lexicon = self._shared_entries

        def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = _InMemoryTokenizer(broadcast_lexicon.value)
            tokenize_segments = tokenizer.per_piece(
                tokenizer.tokens, pa.list_(pa.string())
            )
            for nested in map(tokenize_segments, _slice_batches(batches)):
                yield pa.ListArray.from_arrays(
                    nested.values.offsets.take(nested.offsets), nested.values.values
                )

        return arrow_udf(tokenize, "array<string>")


def document_texts(publications: DataFrame) -> DataFrame:
    """Select ``_id``, ``title`` and ``abstract``, and combine the last two as ``text`` after filling their nulls."""
    texts = fill_nulls(
        publications.select("_id", "title", "abstract"), {"title": "", "abstract": ""}
    )
    return texts.withColumn("text", build_document_text(col("title"), col("abstract")))


def drop_tokenless(documents: DataFrame) -> DataFrame:
    """Drop documents with no tokens, without re-evaluating the tokenizer for the filter."""
    return with_computed(documents, "tokens", col("tokens")).filter(size("tokens") > 0)


def tokenize_corpus(
    publications: DataFrame, tokenizer: Tokenizer, lang: str = "en"
) -> DataFrame:
    """Return :func:`document_texts` with ``tokens`` for publications in ``lang``, dropping those with no tokens."""
    return drop_tokenless(
        tokenizer.tokenize(document_texts(filter_language(publications, lang)), "text")
    )
