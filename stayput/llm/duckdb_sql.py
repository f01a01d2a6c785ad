"""Simple reference implementations of the corpus queries whose results can be fully expressed in DuckDB SQL."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item, size, unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])) AS passage
    FROM items WHERE size > 0),
docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
passages AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])) AS passage
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + size)) AS place
          FROM passages JOIN windows USING (size, passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

ARCHIVED_RECORDS_SQL = """
SELECT page_id, payload_bytes, payload_digest, IF(first_id < page_id, 'revisit', 'response') AS record_type,
       IF(first_id < page_id, first_id, NULL) AS refers_to, url
FROM (SELECT page_id, url, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
             IF(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), NULL) AS first_id
      FROM (SELECT *, coalesce(html, '') AS payload FROM pages))
"""
