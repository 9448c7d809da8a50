"""DuckDB reference implementations of the `queries` expressible in SQL, for comparison in tests."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, asked.vector AS query, other.vec_id,
        list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) asked
    JOIN vectors other ON asked.vec_id <> other.vec_id AND len(asked.vector) = len(other.vector)
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id, query ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT *, row_number() OVER () AS n, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents ORDER BY ALL)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, unnest(
        [array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]
    ) AS run
    FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT n, width, unnest(range(1, len(words) - width + 2)) AS start, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS run
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT n, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT n, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
        FROM runs JOIN windows USING (width, run))
    GROUP BY n
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.n = texts.n WHERE NOT is_item
"""
