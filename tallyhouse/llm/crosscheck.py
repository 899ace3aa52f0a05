"""DuckDB reference SQL for some of the corpus queries. It uses all-pairs comparisons, so keep the input small."""

SHARED_LINE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS position, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
shared AS (
    SELECT key, max(doc_id) AS holder FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> holder) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (doc_id = coalesce(holder, doc_id)), ''))
           AS kept_sha256
FROM keyed LEFT JOIN shared USING (key) GROUP BY doc_id
"""

EMBEDDING_NEAR_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
      AND len(list_filter(embedding, lambda value: value <> 0)) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON r.other = l.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE shingled AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda place: hash(words[place : place + 4]))) AS shingles
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents WHERE text IS NOT NULL)
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON r.other = l.doc_id
)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
       doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
"""

WARC_ROUND_TRIP_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY html) AS first_id FROM pages)
"""
