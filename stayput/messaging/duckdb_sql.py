"""DuckDB SQL equivalents of the retrieval and guardrail queries."""

from stayput.functions.duckdb_sql import ascii_lower, json_string, tokens


def verdict_sql(message: str) -> str:
    """Return a SQL expression for the default guardrail verdict on ``message``."""
    return rf"""CASE WHEN {message} IS NULL OR regexp_full_match({message}, '[ \t\r\n]*') THEN 'empty'
        WHEN regexp_matches({ascii_lower(message)}, 'guaranteed|free forever|무조건') THEN 'banned'
        WHEN length({message}) > 250 THEN 'too_long' ELSE 'ok' END"""


def _embedding_sql(source_sql: str, text_col: str) -> str:
    return f"""
SELECT * EXCLUDE (slots),
       list_transform(range(256), lambda i: len(list_filter(slots, lambda s: s = i)))::FLOAT[] AS embedding
FROM (SELECT *, list_transform({tokens(text_col)}, lambda t: ('0x' || md5(t)[:2])::INTEGER) AS slots FROM ({source_sql}))
"""


_CORPUS_SQL = "SELECT * FROM help_docs WHERE kind IN ('faq', 'terms', 'coupon')"
_COSINE_SQL = "list_cosine_similarity(q.embedding::DOUBLE[], c.embedding::DOUBLE[])"
_NONZERO_EMBEDDING_SQL = "(list_max(embedding) > 0 OR list_min(embedding) < 0)"

PASSAGES_SQL = rf"""
SELECT doc_id, prod_id, (start // 30)::INTEGER AS passage_no,
       array_to_string(words[start + 1:start + 30], ' ') AS passage
FROM (SELECT *, unnest(range(0, len(words), 30)) AS start
      FROM (SELECT doc_id, prod_id, regexp_extract_all(body, '[^ \t\r\n]+') AS words FROM ({_CORPUS_SQL})))
"""

CORPUS_EMBED_SQL = (
    f"SELECT * EXCLUDE (prod_id) FROM ({_embedding_sql(PASSAGES_SQL, 'passage')})"
)

_LATEST_SEARCHES_SQL = """
SELECT user_id, prod_id, detail FROM behavior_logs
WHERE kind = 'search' AND user_id IS NOT NULL AND prod_id IS NOT NULL AND ts IS NOT NULL AND detail IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, prod_id ORDER BY ts DESC, event_id DESC) = 1
"""

PASSAGE_RETRIEVAL_SQL = f"""
WITH q AS MATERIALIZED (SELECT * FROM ({_embedding_sql(_LATEST_SEARCHES_SQL, "detail")}) WHERE {_NONZERO_EMBEDDING_SQL}),
c AS MATERIALIZED (SELECT * FROM ({_embedding_sql(PASSAGES_SQL, "passage")}) WHERE {_NONZERO_EMBEDDING_SQL})
SELECT user_id, prod_id,
       (row_number() OVER (PARTITION BY user_id, prod_id
                           ORDER BY round(cosine, 9) DESC, doc_id, passage_no))::INTEGER AS rank,
       doc_id, passage_no, cosine
FROM (SELECT user_id, q.prod_id, doc_id, passage_no, {_COSINE_SQL} AS cosine
      FROM q JOIN c ON c.prod_id = q.prod_id OR c.prod_id IS NULL)
WHERE cosine > 0 QUALIFY rank <= 3
"""

VECTOR_TOPK_SQL = f"""
WITH q AS MATERIALIZED (SELECT * FROM help_docs WHERE kind = 'question' AND {_NONZERO_EMBEDDING_SQL}),
c AS MATERIALIZED ({_CORPUS_SQL} AND {_NONZERO_EMBEDDING_SQL})
SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY round(cosine, 9) DESC, doc_id))::INTEGER AS rank,
       doc_id, cosine
FROM (SELECT q.doc_id AS question_id, c.doc_id, {_COSINE_SQL} AS cosine FROM q JOIN c ON c.doc_id <> q.doc_id)
QUALIFY rank <= 3
"""

MESSAGE_GUARDRAILS_SQL = f"""
SELECT id, length(message)::INTEGER AS n_chars, {verdict_sql("message")} AS verdict
FROM (SELECT id, {json_string("payload", "$.params.text")} AS message
      FROM ai_action_log WHERE action_type = 'message')
"""
