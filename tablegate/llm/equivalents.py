"""Brute-force reference implementations of selected corpus plans in DuckDB SQL, used to cross-check them in tests."""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
tokens AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
           unnest([md5_number(array_to_string(words[n + 1:n + 20], ' ')) FOR n IN range(len(words) - 19)]) AS passage
    FROM split
),
judged AS (
    SELECT doc_id, place, word,
           passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM tokens
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT * FROM judged QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

EXACT_TOP_K_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id,
           list_transform(embedding, lambda x: floor(1024 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT asked.row_no AS query_no, asked.vec_id AS query_id, found.vec_id,
           CAST(list_dot_product(asked.vector, found.vector) AS BIGINT) AS score
    FROM vectors asked JOIN vectors found ON asked.row_no <> found.row_no
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_no ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""
