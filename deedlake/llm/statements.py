"""Brute-force DuckDB reference SQL for some of the built-in queries. Assumes the input tables have unique ids."""

BASE_SECRET_COUNTS_SQL = r"""
WITH matches AS (
    SELECT doc_id,
        regexp_extract_all(
            text, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
        ) AS assigned,
        regexp_extract_all(text, 'AKIA[A-Z0-9]+') AS access_keys,
        regexp_extract_all(text, '[0-9a-f]+') AS hex_runs
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
)
SELECT doc_id,
    len([found FOR found IN assigned IF len(found) >= 6]) AS n_assign,
    len([found FOR found IN access_keys IF len(found) >= 20]) AS n_access,
    len([found FOR found IN hex_runs IF len(found) >= 24]) AS n_hex
FROM matches
"""

KEPT_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), passages AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeats AS (
    SELECT doc_id, place AS first FROM passages QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, first + 50)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

_VALID_VECTORS_SQL = """
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
        AND len([part FOR part IN embedding IF part <> 0]) > 0
"""

VECTOR_GROUPS_SQL = f"""
WITH RECURSIVE vectors AS MATERIALIZED ({_VALID_VECTORS_SQL}), links AS (
    SELECT one.vec_id, other.vec_id AS linked
    FROM vectors AS one JOIN vectors AS other USING (label)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.93
), reach(vec_id, origin) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT linked, origin FROM reach JOIN links USING (vec_id)
), degrees AS (
    SELECT vec_id, count(linked) AS n_links FROM embeddings LEFT JOIN links USING (vec_id) GROUP BY vec_id
)
SELECT vec_id, n_links, min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reach JOIN degrees USING (vec_id)
GROUP BY vec_id, n_links
"""

NEAREST_VECTORS_SQL = f"""
WITH vectors AS MATERIALIZED ({_VALID_VECTORS_SQL}), distances AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_distance(asked.vector, other.vector) AS score
    FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INTEGER AS rank, vec_id, score
FROM distances
QUALIFY rank <= 10
"""
