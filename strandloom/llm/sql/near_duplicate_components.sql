-- Each document's number of 4-word shingles, and the smallest id that links of at least 85% lead to.
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_no,
        concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along, lead(word, 3) OVER along) AS shingle
    FROM (SELECT row_no, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW along AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no
), links AS (
    SELECT a, b
    FROM (
        SELECT x.row_no AS a, y.row_no AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sizes x ON x.row_no = a JOIN sizes y ON y.row_no = b
    WHERE 100 * common >= 85 * (x.size + y.size - common)
), reached(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM worded
    UNION
    SELECT b, doc_id FROM reached JOIN links ON a = row_no
)
SELECT w.doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM worded w
JOIN (SELECT row_no, min(doc_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
LEFT JOIN sizes USING (row_no)
