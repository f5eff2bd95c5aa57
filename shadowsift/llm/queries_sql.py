"""Brute-force (all-pairs) DuckDB reference queries for the two near-duplicate reports in `queries`."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_REACHABLE_CTE = """reachable(id, root) AS (
        SELECT id, id FROM nodes
        UNION
        SELECT other, root FROM reachable JOIN links ON id = one WHERE root < other
    ), components AS (SELECT id, min(root) AS component_id FROM reachable GROUP BY id)"""

EMBEDDING_GROUPS_SQL = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
    usable AS MATERIALIZED (
        SELECT id, label, len(vector) AS width, vector FROM nodes
        WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
    ), pairs AS MATERIALIZED (
        SELECT a.id AS one, b.id AS other, list_cosine_similarity(a.vector, b.vector) AS cosine
        FROM usable a JOIN usable b USING (label, width) WHERE a.id <> b.id
    ), links AS (SELECT one, other FROM pairs WHERE cosine >= 0.98), {_REACHABLE_CTE}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE one = id) AS n_links, component_id, id = component_id AS kept
    FROM components"""

DOCUMENT_GROUPS_SQL = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id AS id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
    ), shingles AS (
        SELECT id, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS shingle FROM texts WHERE len(words) > 1
        UNION
        SELECT id, words[1] FROM texts WHERE len(words) = 1
    ), nodes AS (SELECT id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
    pairs AS (
        SELECT a.id AS one, b.id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT one, other FROM pairs JOIN nodes a ON a.id = one JOIN nodes b ON b.id = other
        WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
    ), {_REACHABLE_CTE}
    SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept FROM nodes JOIN components USING (id)"""
