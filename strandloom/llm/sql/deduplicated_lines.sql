-- Each text without the pairs of lines that start earlier in the corpus, and without the later copies of each line
-- that has at least five words, 30 characters other than white space, or ten copies.
WITH texts AS (
    SELECT doc_id, text, row_number() OVER (ORDER BY doc_id NULLS LAST, text) AS text_no
    FROM (SELECT DISTINCT doc_id, text FROM documents)
), lines AS (
    SELECT text_no, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT text_no, string_split(text, chr(10)) AS parts FROM texts)
), worded AS (
    SELECT *, lead(line) OVER (PARTITION BY text_no ORDER BY line_no) AS next_line
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), repeats AS (
    SELECT text_no, line_no,
        (len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) >= 5
            OR length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) >= 30
            OR count(*) OVER (PARTITION BY line) >= 10)
            AND row_number() OVER (PARTITION BY line ORDER BY text_no, line_no) > 1 AS alone,
        next_line IS NOT NULL
            AND row_number() OVER (PARTITION BY line, next_line ORDER BY text_no, line_no) > 1 AS with_next
    FROM worded
), judged AS (
    SELECT text_no, line_no,
        alone OR with_next OR lag(with_next, 1, false) OVER (PARTITION BY text_no ORDER BY line_no) AS goes
    FROM repeats
), marked AS (
    SELECT text_no, line_no, line,
        coalesce(goes, lag(goes IGNORE NULLS) OVER down AND lead(goes IGNORE NULLS) OVER down, false) AS deleted,
        goes AND NOT coalesce(lag(goes IGNORE NULLS) OVER down, false) AS opens
    FROM lines LEFT JOIN judged USING (text_no, line_no)
    WINDOW down AS (PARTITION BY text_no ORDER BY line_no)
), shortened AS (
    SELECT text_no, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE NOT deleted), '') AS text,
        count(*) FILTER (WHERE deleted) AS n_lines, count(*) FILTER (WHERE opens) AS n_runs
    FROM marked GROUP BY text_no
)
SELECT d.doc_id, s.text, coalesce(n_lines, 0) AS n_deleted_lines, coalesce(n_runs, 0) AS n_deleted_runs
FROM documents d
JOIN texts t ON d.doc_id IS NOT DISTINCT FROM t.doc_id AND d.text IS NOT DISTINCT FROM t.text
LEFT JOIN shortened s ON s.text_no = t.text_no
