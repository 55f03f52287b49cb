WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word, 2) OVER along IS NOT NULL
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
        FROM shingles AS one JOIN shingles AS other USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS of_a ON of_a.doc_id = a
    JOIN sizes AS of_b ON of_b.doc_id = b
    WHERE 100 * common >= 90 * (of_a.n_shingles + of_b.n_shingles - common)
),
reachable AS (
    SELECT doc_id, doc_id AS a FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links USING (a)
)
SELECT doc_id, n_shingles, min(a) AS component_id, count(*) AS component_size
FROM sizes JOIN reachable USING (doc_id)
GROUP BY ALL
