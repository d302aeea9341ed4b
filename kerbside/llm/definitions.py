"""Reference DuckDB SQL for the corpus queries that can be fully expressed in SQL.

The queries read tables by name and are not designed to scale. Tests compare the Spark jobs'
output against them.
"""

HAMMING_NEIGHBOURS = """
WITH codes AS (
    SELECT vec_id, array_to_string([(x > 0)::INT FOR x IN embedding], '') AS bits
    FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id, hamming(q.bits, c.bits)::INT AS distance
    FROM codes q JOIN codes c ON q.vec_id % 20 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id)::INT AS rank,
    vec_id, distance
FROM distances
QUALIFY rank <= 10
"""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(w[i:i + 2], ' ') FOR i IN generate_series(1, greatest(len(w) - 2, 1))]
    ) AS shingle
    FROM words
    WHERE len(w) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 90 * (x.n + y.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id)
GROUP BY ALL
"""
