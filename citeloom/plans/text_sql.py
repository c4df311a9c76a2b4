"""DuckDB SQL queries for tokenization and embedding with a pretrained model."""

from citeloom.plans.common_sql import DOCUMENT_TEXT, embedded, tokenized

_ENGLISH = "(SELECT _id, title, abstract FROM publications WHERE lang = 'en')"

NORMALIZE_TEXT = f"""
SELECT _id, folded, expanded FROM {tokenized("(SELECT _id, title, abstract FROM publications)", DOCUMENT_TEXT)}"""

TOKENIZE_CORPUS = f"""
SELECT _id, array_to_string(texts.tokens, ' ') AS tokens, len(texts.tokens)::INT AS token_count
FROM {tokenized(_ENGLISH, DOCUMENT_TEXT)} texts WHERE len(texts.tokens) > 0"""

SQL_TITLE_TERM_COUNTS = f"""
SELECT term, count(*) AS occurrences, count(DISTINCT row_id) AS title_count
FROM (SELECT row_id, unnest(tokens) AS term FROM {tokenized(_ENGLISH, "title")}) GROUP BY term"""

EMBED_WITH_STORED_MODEL = f"""
SELECT _id, len(tokens)::INT AS token_count, known_count, features
FROM {embedded(tokenized(_ENGLISH, DOCUMENT_TEXT))} WHERE len(tokens) > 0"""

TITLE_ABSTRACT_SIMILARITY = f"""
SELECT _id, CASE WHEN list_dot_product(of_title, of_title) * list_dot_product(features, features) = 0 THEN -100000
                 ELSE list_cosine_similarity(of_title, features) END AS cosim
FROM (SELECT DISTINCT ON (_id) _id, features AS of_title FROM {embedded(tokenized(_ENGLISH, "title"))})
JOIN {embedded(tokenized(_ENGLISH, "abstract"))} USING (_id)"""
