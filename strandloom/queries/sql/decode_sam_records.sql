-- The SAM records that place a read, decoded.
WITH placed AS (
    SELECT DISTINCT *, if(flag & 16 > 0, '-', '+') AS strand,
           CASE WHEN flag & 256 > 0 THEN 'secondary' WHEN flag & 2048 > 0 THEN 'supplementary'
                ELSE 'primary' END AS kind
    FROM sam_records
    WHERE flag & 4 = 0 AND rname != '*' AND pos > 0
      AND regexp_full_match(cigar, '([0-9]{1,9}[MIDSH])+') AND NOT regexp_matches(cigar, '(^|[A-Z])0+[A-Z]')
), lenders AS (
    SELECT library_id, sample, mate, qname, arg_min(upper(seq), line_no) AS lent,
           arg_min(strand, line_no) AS lent_strand
    FROM placed WHERE kind = 'primary' AND seq != '*' GROUP BY ALL
), decoded AS (
    SELECT library_id, sample, mate, line_no, qname AS read_id, rname AS contig_id, pos - 1 AS start_pos,
           pos - 1 + coalesce(list_sum(regexp_extract_all(cigar, '([0-9]+)[MD]', 1)::BIGINT[]), 0)::BIGINT AS end_pos,
           strand, kind, cigar,
           [tag[6:] FOR tag IN tags IF regexp_full_match(tag, 'NM:i:[0-9]{1,9}')][1]::INT AS edit_distance,
           CASE WHEN seq != '*' THEN upper(seq) WHEN strand = lent_strand THEN lent
                ELSE reverse(translate(lent, 'ACGT', 'TGCA')) END AS seq
    FROM placed LEFT JOIN lenders USING (library_id, sample, mate, qname)
)
SELECT *, (NOT regexp_matches(cigar, '[SH]|^[0-9]+[ID]|[ID]$') AND edit_distance < 11
           AND list_sum(regexp_extract_all(cigar, '([0-9]+)[MI]', 1)::BIGINT[]) = length(seq)) IS TRUE AS usable
FROM decoded
