-- The registry once every export has arrived.
SELECT assembly_type, biosample, bioproject, sample, library_id,
       short_r1_filename, short_r2_filename, long_filename, export_id
FROM build_sample_sheets
QUALIFY export_id = min(export_id) OVER (PARTITION BY assembly_type, biosample)
