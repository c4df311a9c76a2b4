"""Tokenize publication text, train word vectors and embed the corpus."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from citeloom.functions.publications import build_document_text
from citeloom.functions.vectors import cosine_similarity
from citeloom.operators import tokenizer
from citeloom.operators.cleaning import filter_language
from citeloom.operators.embedding import WordModel
from citeloom.operators.language_model import fit_lemma_model, tokenize_in_context
from citeloom.operators.relational import count_rows
from citeloom.operators.scaling import ensure_parallelism
from citeloom.operators.skipgram import SkipGram, fit_word2vec
from citeloom.operators.tokenizer import Tokenizer
from citeloom.sources.files import sink_parquet
from citeloom.sources.tables import read_publications, read_table
from citeloom.workspace import Scratch, new_run_dir

log = logging.getLogger(__name__)

TEXT_FIELDS = ("title", "abstract", "lang")

_TITLE_TERMS = """
SELECT term, count_if(NOT once) AS occurrences, count_if(once) AS title_count
FROM (SELECT tokenize(title) AS words FROM {publications} WHERE lang = 'en')
LATERAL VIEW explode(array(words)) AS tokens
LATERAL VIEW stack(2, false, tokens, true, array_distinct(tokens)) AS once, terms
LATERAL VIEW explode(terms) AS term
GROUP BY term"""


def read_tokenizer(spark: SparkSession, data_dir: str) -> Tokenizer:
    """Build a tokenizer from the lexicon in ``data_dir``."""
    return Tokenizer(read_table(spark, data_dir, "lexicon"))


def read_word_model(spark: SparkSession, data_dir: str) -> WordModel:
    """Load the word model used to embed the articles in ``data_dir``."""
    return WordModel(read_table(spark, data_dir, "word_vectors"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_publications(spark, data_dir, *TEXT_FIELDS))


def _join_tokens(documents: DataFrame) -> DataFrame:
    return documents.select(
        "_id",
        array_join("tokens", " ").alias("tokens"),
        size("tokens").alias("token_count"),
    )


def store_embedded_corpus(
    publications: DataFrame,
    words: Tokenizer,
    output: str,
    lang: str = "en",
    training: SkipGram = SkipGram(),
) -> DataFrame:
    """Tokenize the publications in one language, train word vectors on them and embed them.

    Writes the record ``counts``, the ``word_model`` and finally the ``corpus`` under ``output``. Returns the corpus.
    """
    counts = count_rows(publications, {"language_rows": col("lang") == lang})
    log.info(
        "%d records, %d in the corpus language",
        *sink_parquet(counts, f"{output}/counts").first(),
    )
    with Scratch(publications.sparkSession, "tokens") as scratch:
        tokenized = tokenizer.tokenize_corpus(publications, words, lang)
        # The text column only duplicates title and abstract, so recomputing it is cheaper than materializing it.
        staged = scratch.store(tokenized.drop("text"))
        text = build_document_text(col("title"), col("abstract"))
        documents = staged.withColumn("text", text).select(*tokenized.columns)
        model = WordModel(
            sink_parquet(fit_word2vec(documents, training), f"{output}/word_model"),
            training.dimensions,
        )
        return sink_parquet(
            model.embed(documents).drop("token_count", "known_count"),
            f"{output}/corpus",
        )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication's text with accents ``folded``, and then lowercased with contractions ``expanded``."""
    texts = tokenizer.document_texts(_read_texts(spark, data_dir))
    return (
        read_tokenizer(spark, data_dir)
        .normalize(texts, "text")
        .select("_id", "folded", "expanded")
    )


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each English publication's lemmas, in order, as a space-separated string."""
    return _join_tokens(
        tokenizer.tokenize_corpus(
            _read_texts(spark, data_dir), read_tokenizer(spark, data_dir)
        )
    )


def tokenize_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`tokenize_corpus`, but transliterate all scripts and lemmatize from context, without a lexicon."""
    texts = tokenizer.document_texts(filter_language(_read_texts(spark, data_dir)))
    with Scratch(spark, "lemmas") as scratch:
        model = fit_lemma_model(
            read_table(spark, data_dir, "tagged_sentences"), scratch
        )
        documents = tokenize_in_context(texts.select("_id", "text"), model, scratch)
        return scratch.keep(_join_tokens(tokenizer.drop_tokenless(documents)))


def sql_title_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term and document frequencies for English titles using the ``tokenize(text)`` SQL function."""
    read_tokenizer(spark, data_dir).register_sql_function()
    return spark.sql(
        _TITLE_TERMS, publications=read_publications(spark, data_dir, "title", "lang")
    )


def train_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save word vectors on the English publications; return each word with its count and stored vector."""
    documents = tokenizer.tokenize_corpus(
        _read_texts(spark, data_dir), read_tokenizer(spark, data_dir)
    )
    with Scratch(spark, "tokens") as scratch:
        vocab = sink_parquet(
            fit_word2vec(scratch.store(documents.select("tokens"))),
            new_run_dir(spark, "word-model"),
        )
    return vocab.select(
        "word", "occurrences", col("weights").cast("array<double>").alias("vector")
    )


def embed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the embedding job and return each document's stored tokens and vector."""
    texts = _read_texts(spark, data_dir)
    text_tokenizer = read_tokenizer(spark, data_dir)
    corpus = store_embedded_corpus(texts, text_tokenizer, new_run_dir(spark, "corpus"))
    return corpus.select("_id", array_join("tokens", " ").alias("tokens"), "features")


def embed_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each English publication as the mean of its tokens' pretrained word vectors."""
    texts = tokenizer.document_texts(filter_language(_read_texts(spark, data_dir)))
    embedded = read_word_model(spark, data_dir).embed(
        read_tokenizer(spark, data_dir).tokenize(texts, "text")
    )
    return embedded.filter(col("token_count") > 0).select(
        "_id", "token_count", "known_count", "features"
    )


def title_abstract_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title-abstract cosine similarity for each English record; a low score suggests a mismatched abstract."""
    text_tokenizer = read_tokenizer(spark, data_dir)
    model = read_word_model(spark, data_dir)
    titles = model.embed(
        text_tokenizer.tokenize(filter_language(_read_texts(spark, data_dir)), "title")
    )
    abstracts = titles.select("_id", "abstract", col("features").alias("of_title"))
    embeddings = model.embed(text_tokenizer.tokenize(abstracts, "abstract"))
    return embeddings.select(
        "_id", cosine_similarity(col("of_title"), col("features")).alias("cosim")
    )
