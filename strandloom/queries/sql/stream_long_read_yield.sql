-- Long-read yield per isolate and hour, once every read has arrived.
SELECT library_id, sample, date_trunc('hour', start_time) AS hour_start, count(*) AS n_reads,
       sum(length(seq))::BIGINT AS total_bases, sum(if(length(seq) >= 1000, length(seq), 0))::BIGINT AS usable_bases,
       sum(usable_bases) OVER (PARTITION BY library_id, sample ORDER BY hour_start)::BIGINT
           AS cumulative_usable_bases
FROM well_formed_long_reads WHERE start_time IS NOT NULL GROUP BY library_id, sample, hour_start
