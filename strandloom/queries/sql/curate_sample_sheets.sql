-- The generated sheets after all exports have been merged in.
SELECT assembly_type, biosample, bioproject, sample, library_id,
       short_r1_filename, short_r2_filename, long_filename, export_id
FROM (SELECT * FROM sample_sheets WHERE NOT hand_written AND biosample IS NOT NULL
      UNION ALL BY NAME SELECT * FROM build_sample_sheets)
QUALIFY row_number() OVER (PARTITION BY assembly_type, biosample ORDER BY row_ord NULLS LAST, export_id) = 1
