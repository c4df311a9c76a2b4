import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import Word2Vec
from pyspark.sql.functions import xxhash64

from citeloom.operators import language_model, tokenizer
from citeloom.operators.embedding import WordModel
from citeloom.operators.skipgram import SkipGram, fit_word2vec
from citeloom.operators.tokenizer import Tokenizer
from citeloom.plans import text
from citeloom.sources.files import create_inline_table
from citeloom.sources.tables import read_publications, read_table
from citeloom.workspace import Scratch
from tests.support import assert_same_rows, load_distinct_records, rows, settings

CASES = {
    "3GIO. x 7qx b2b": [],
    "We DON’T rank": ["rank"],
    "Straße café 360° graphs": ["strasse", "cafe", "graph"],
    "ranked authors author's": ["ranks", "author"],
    "'don't' don'ts gonna": ["don", "don", "ts", "going", "to"],
    "ab图cd İi \N{KELVIN SIGN}k": ["ab", "cd"],
    "": [],
    None: [],
}


def cosine_similarity_matrix(vectors):
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def find_nearest_neighbours(vectors):
    return (cosine_similarity_matrix(vectors) - 3 * np.eye(len(vectors))).argmax(axis=1)


@pytest.mark.parametrize("max_in_memory", [1000, 0], ids=["in memory", "by joins"])
def test_tokenizer_edge_cases(spark, awkward_dir, max_in_memory):
    texts_df = create_inline_table(
        spark, [(case,) for case in CASES] * 2, "text string"
    )
    actual_df = Tokenizer(
        read_table(spark, awkward_dir, "lexicon"), max_in_memory
    ).tokenize(texts_df, "text")
    assert_same_rows(actual_df, list(CASES.items()) * 2)


def test_join_fallback_matches_in_memory_lexicon_and_model_lookups(spark, data_dir):
    lexicon_df = read_table(spark, data_dir, "lexicon")
    vectors_df = read_table(spark, data_dir, "word_vectors")
    texts_df = tokenizer.document_texts(read_publications(spark, data_dir)).select(
        "_id", "text"
    )
    tokens_df = Tokenizer(lexicon_df).tokenize(texts_df, "text")
    assert_same_rows(
        Tokenizer(lexicon_df, max_in_memory=0).tokenize(texts_df, "text"), tokens_df
    )
    assert_same_rows(
        WordModel(vectors_df, max_in_memory=0).embed(tokens_df),
        WordModel(vectors_df).embed(tokens_df),
    )
    join_result_df = tokenizer.expand_contractions(
        texts_df, "text", lexicon_df, max_forms=0
    )
    assert_same_rows(
        join_result_df, tokenizer.expand_contractions(texts_df, "text", lexicon_df)
    )


def test_character_replacements_apply_once_including_ascii(spark):
    replacements = [
        ("é", "letter", "q"),
        ("q", "letter", "kw"),
        ("]", "letter", ""),
        (" ", "letter", ""),
    ]
    lexicon_df = create_inline_table(
        spark, replacements, "form string, kind string, replacement string"
    )
    texts_df = create_inline_table(spark, [("é q]a",)], "text string")
    assert rows(tokenizer.fold_accents(texts_df, "text", lexicon_df)) == [("qkwa",)]
    assert Tokenizer(lexicon_df).tokenize(texts_df, "text").first().tokens == ["qkwa"]


def test_tokenizer_is_callable_from_sql(spark, awkward_dir):
    text.read_tokenizer(spark, awkward_dir).register_sql_function()
    assert rows(spark.sql("SELECT tokenize('Café graphs')")) == [(["cafe", "graph"],)]


def test_sql_tokenizer_output_is_unchanged_when_lexicon_exceeds_memory_limit(
    spark, awkward_dir, monkeypatch
):
    expected = rows(text.sql_title_term_counts(spark, awkward_dir))
    new_session = spark.newSession()
    monkeypatch.setattr(
        text, "Tokenizer", lambda lexicon: Tokenizer(lexicon, max_in_memory=0)
    )
    assert_same_rows(text.sql_title_term_counts(new_session, awkward_dir), expected)
    cases_df = create_inline_table(
        new_session, [(case,) for case in CASES], "text string"
    )
    assert_same_rows(
        new_session.sql("SELECT text, tokenize(text) FROM {cases}", cases=cases_df),
        list(CASES.items()),
    )


def test_loaded_mllib_model_matches_mllib_embeddings(spark, tmp_path):
    documents_df = create_inline_table(
        spark,
        [(["a", "b", "a", "rare"],), (["b", "a"],), (["other"],)],
        "tokens array<string>",
    )
    model = Word2Vec(
        vectorSize=4, minCount=2, inputCol="tokens", outputCol="features"
    ).fit(documents_df)
    model.save(str(tmp_path / "model"))
    actual = [
        row.features
        for row in WordModel.load(spark, str(tmp_path / "model"))
        .embed(documents_df)
        .collect()
    ]
    assert np.allclose(
        actual,
        [row.features for row in model.transform(documents_df).collect()],
        atol=1e-7,
    )


def test_word_vectors_cluster_by_topic_and_are_independent_of_input_partitioning(spark):
    rng = random.Random(5)
    texts = [
        ([f"{topic}{rng.randrange(10)}" for _ in range(rng.randrange(30))],)
        for topic in "abcd" * 100
    ]
    documents_df = create_inline_table(
        spark, [*texts, *[(["xx", "yy"],)] * 6, (["once"],)], "tokens array<string>"
    )
    words, _, vectors = zip(
        *sorted(
            fit_word2vec(
                documents_df, SkipGram(dimensions=16, passes=3, partitions=2)
            ).collect()
        )
    )
    assert len(words) == 42 and all(map(any, vectors))
    assert [
        words[neighbour][0] for neighbour in find_nearest_neighbours(vectors[:40])
    ] == [word[0] for word in words[:40]]

    config = SkipGram(dimensions=16, passes=2, partitions=1)
    assert_same_rows(
        *(
            fit_word2vec(documents_df.repartition(num_partitions), config)
            for num_partitions in (1, 5)
        )
    )


def test_word_vectors_cluster_by_field_of_study(spark, sample_dir):
    field_by_id = {
        record["_id"]: (record["fos"] or [None])[0]
        for record in load_distinct_records(sample_dir)
    }
    fields_by_token = defaultdict(list)
    for doc_id, tokens, _ in rows(text.tokenize_corpus(spark, sample_dir)):
        for token in tokens.split():
            fields_by_token[token].append(field_by_id[doc_id])

    word_vectors = rows(text.train_word_vectors(spark, sample_dir))
    assert {row[0]: row[1] for row in word_vectors} == {
        word: len(fields)
        for word, fields in fields_by_token.items()
        if len(fields) >= 5
    }
    assert all(
        len(vector) == 100 and np.isfinite(vector).all() and any(vector)
        for *_, vector in word_vectors
    )
    words, _, vectors = zip(*(row for row in word_vectors if row[1] >= 20))
    top_fields = np.array(
        [
            Counter(filter(None, fields_by_token[word])).most_common(1)[0][0]
            for word in words
        ]
    )
    assert (
        top_fields[find_nearest_neighbours(vectors)] == top_fields
    ).mean() >= 1.5 * (top_fields[:, None] == top_fields).mean()


def test_saved_corpus_embeddings_match_saved_model(spark, data_dir, tmp_path):
    publications_df = read_publications(spark, data_dir)
    corpus_df = text.store_embedded_corpus(
        publications_df, text.read_tokenizer(spark, data_dir), str(tmp_path)
    )
    assert corpus_df.columns == [
        "_id",
        "title",
        "abstract",
        "text",
        "tokens",
        "features",
    ]
    counts = rows(spark.read.parquet(str(tmp_path / "counts")))
    assert counts == [
        (publications_df.count(), publications_df.filter("lang = 'en'").count())
    ]

    word_vectors = dict(
        rows(WordModel.load(spark, str(tmp_path / "word_model")).vectors)
    )
    documents = corpus_df.collect()
    for document in documents:
        assert np.allclose(
            document.features,
            np.mean(
                [word_vectors.get(token, [0] * 100) for token in document.tokens],
                axis=0,
            ),
        )


def test_embedding_job_is_deterministic_across_partition_counts(
    spark, tiny_dir, tmp_path
):
    publications_df = read_publications(spark, tiny_dir)
    text_tokenizer = text.read_tokenizer(spark, tiny_dir)

    def compute_embeddings(num_partitions):
        repartitioned_df = publications_df.repartition(num_partitions)
        output_dir = str(tmp_path / str(num_partitions))
        corpus_df = text.store_embedded_corpus(
            repartitioned_df, text_tokenizer, output_dir, training=SkipGram(passes=2)
        )
        return sorted(rows(corpus_df.select("_id", "features")))

    baseline = compute_embeddings(1)
    assert any(any(features) for _, features in baseline)
    assert np.array_equal(
        [features for _, features in baseline],
        [features for _, features in compute_embeddings(3)],
    )


def test_embedding_job_omits_concatenated_text_from_intermediate_tables(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_store, stored_dtypes = Scratch.store, []
    monkeypatch.setattr(
        Scratch,
        "store",
        lambda scratch, df: stored_dtypes.extend(df.dtypes)
        or original_store(scratch, df),
    )
    publications_df = read_publications(spark, awkward_dir)
    text_tokenizer = text.read_tokenizer(spark, awkward_dir)
    corpus_df = text.store_embedded_corpus(
        publications_df, text_tokenizer, str(tmp_path), training=SkipGram(passes=1)
    )
    assert ("abstract", "string") in stored_dtypes and (
        "text",
        "string",
    ) not in stored_dtypes
    assert_same_rows(
        corpus_df.drop("features"),
        tokenizer.tokenize_corpus(publications_df, text_tokenizer),
    )


def test_document_embeddings_cluster_by_field_of_study(spark, sample_dir):
    corpus_df = text.embed_corpus(spark, sample_dir)
    assert_same_rows(
        corpus_df.select("_id", "tokens"),
        text.tokenize_corpus(spark, sample_dir).select("_id", "tokens"),
    )
    field_by_id = {
        record["_id"]: (record["fos"] or [None])[0]
        for record in load_distinct_records(sample_dir)
    }
    fields, vectors = zip(
        *(
            (field_by_id[key], vector)
            for key, _, vector in rows(corpus_df)
            if field_by_id[key] and any(vector)
        )
    )
    same_field = np.array(fields)[:, None] == np.array(fields)
    similarity = cosine_similarity_matrix(vectors)
    assert similarity[same_field].mean() > similarity[~same_field].mean() + 0.1


# Synthetic sentences with tokens formatted as word/tag or word/tag/lemma.
TAGGED_TRAINING_SENTENCES = [
    "The/DET building/NOUN of/ADP boxes/NOUN/box",
    "the/DET meeting/NOUN of/ADP critics/NOUN/critic",
    "a/DET saw/NOUN of/ADP steel/NOUN",
    "we/PRON saw/VERB/see the/DET spies/NOUN/spy",
    "they/PRON saw/VERB/See the/DET films/NOUN/film",
    "we/PRON are/AUX naming/VERB/name the/DET dogs/NOUN/dog",
    "they/PRON are/AUX taming/VERB/tame the/DET cats/NOUN/cat",
    "the/DET framing/NOUN dropped/VERB/drop",
]
LEMMA_CASES = {
    "The timing of news": ["timing", "news"],
    "We are timing the time": ["time", "time"],
    "They saw the saw of steel": ["see", "saw", "steel"],
    "Children wrote": ["child", "write"],
    "Studies don’t stopped boxes, et al.": ["study", "stop", "box"],
    "Москва λόγο Straße naïve": ["moskva", "logo", "strasse", "naive"],
    "": [],
}


def test_transliterates_scripts_and_disambiguates_lemmas_by_context(spark):
    tagged_sentences = [
        [(*token.split("/"), token.split("/")[0])[:3] for token in sentence.split()]
        for sentence in TAGGED_TRAINING_SENTENCES
    ]
    edge_cases = [
        None,
        [],
        [None, (None, None, None), ("saw", "", "")],
        tagged_sentences[2],
        tagged_sentences[2],
    ]
    sentences_df = spark.createDataFrame(
        zip(tagged_sentences + edge_cases),
        "tokens array<struct<word string, tag string, lemma string>>",
    )
    documents_df = create_inline_table(
        spark, [(line, line) for line in LEMMA_CASES], "key string, text string"
    )
    with Scratch(spark, "test") as scratch:
        model = language_model.fit_lemma_model(sentences_df, scratch, min_words=1)
        assert (
            dict(rows(language_model.tokenize_in_context(documents_df, model, scratch)))
            == LEMMA_CASES
        )
        no_context_model = model._replace(contexts=model.contexts.limit(0))
        without_context = dict(
            rows(
                language_model.tokenize_in_context(
                    documents_df, no_context_model, scratch
                )
            )
        )
    assert without_context["The timing of news"] == ["time", "news"]
    assert without_context["They saw the saw of steel"] == ["see", "see", "steel"]


def test_token_shuffles_exclude_context_lift_columns(spark, capsys):
    tagged_sentences = [
        [(*token.split("/"), token.split("/")[0])[:3] for token in sentence.split()]
        for sentence in TAGGED_TRAINING_SENTENCES
    ]
    sentences_df = spark.createDataFrame(
        zip(tagged_sentences),
        "tokens array<struct<word string, tag string, lemma string>>",
    )
    documents_df = create_inline_table(
        spark, [(line, line) for line in LEMMA_CASES], "key string, text string"
    )
    with Scratch(spark, "test") as scratch, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        model = language_model.fit_lemma_model(sentences_df, scratch, min_words=1)
        language_model.tokenize_in_context(documents_df, model, scratch).explain(
            "formatted"
        )
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput (.*\bpos#.*)", capsys.readouterr().out
        )
        assert shuffle_inputs and not any(
            "lifts" in columns for columns in shuffle_inputs
        )
        assert (
            dict(
                rows(
                    language_model.tokenize_in_context(
                        documents_df, model, scratch, max_broadcast=2
                    )
                )
            )
            == LEMMA_CASES
        )


def test_lemma_model_has_high_precision_on_held_out_sentences(spark, sample_dir):
    sentences_df = read_table(spark, sample_dir, "tagged_sentences")
    is_held_out = xxhash64("tokens") % 20 == 0
    texts_df = sentences_df.filter(is_held_out).selectExpr(
        "tokens.lemma AS truth", "array_join(tokens.word, ' ') AS text"
    )
    with Scratch(spark, "test") as scratch:
        model = language_model.fit_lemma_model(
            sentences_df.filter(~is_held_out), scratch
        )
        results = rows(
            language_model.tokenize_in_context(texts_df.dropna(), model, scratch)
        )
    num_correct = sum(
        (Counter(tokens) & Counter(str(lemma).lower() for lemma in expected)).total()
        for expected, tokens in results
    )
    assert num_correct >= 0.96 * sum(len(tokens) for _, tokens in results)


def test_spelling_lexicon_is_empty_for_ascii_corpus(spark):
    assert language_model.build_spelling_lexicon(
        create_inline_table(spark, [("plain words",)], "text string")
    ).isEmpty()


def test_predicted_lemmas_agree_with_independent_lexicon(spark, sample_dir):
    def count_tokens(query):
        return Counter(
            (key, token)
            for key, tokens, _ in rows(query(spark, sample_dir))
            for token in tokens.split()
        )

    model_counts = count_tokens(text.tokenize_with_language_model)
    lexicon_counts = count_tokens(text.tokenize_corpus)
    assert (model_counts & lexicon_counts).total() >= 0.9 * max(
        model_counts.total(), lexicon_counts.total()
    )
