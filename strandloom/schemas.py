"""Input table schemas and key columns."""

ISOLATE_KEY = ["library_id", "sample"]
LONG_READ_KEY = [*ISOLATE_KEY, "read_id"]
PAIR_KEY = [*ISOLATE_KEY, "read_id"]
SHORT_READ_KEY = [*PAIR_KEY, "mate"]
DRAFT_KEY = [*ISOLATE_KEY, "assembler", "subset"]
CONTIG_KEY = [*ISOLATE_KEY, "contig_id"]
CLUSTER_KEY = [*ISOLATE_KEY, "cluster_id"]
GRAPH_KEY = [*ISOLATE_KEY, "cluster_name", "stage"]
GRAPH_LINE_KEY = [*GRAPH_KEY, "line_no"]
SAM_RECORD_KEY = [*ISOLATE_KEY, "mate", "line_no"]
SPOT_KEY = ["run", "spot_no"]
TARGET_KEY = ["assembly_type", *ISOLATE_KEY]

TABLE_SCHEMAS = {
    "runinfo": """
        row_ord bigint, export_id bigint, export_file string, fetched_at timestamp_ntz, run string,
        release_date timestamp_ntz, spots bigint, bases bigint, size_mb bigint, library_strategy string,
        library_source string, library_layout string, platform string, bioproject string, biosample string,
        sample_name string, scientific_name string""",
    "sample_sheets": """
        row_ord bigint, sheet_path string, assembly_type string, hand_written boolean, biosample string,
        bioproject string, sample string, library_id string, short_r1_filename string,
        short_r2_filename string, long_filename string""",
    "file_listing": "path string, size_bytes bigint, modified_at timestamp_ntz, incomplete boolean",
    "inbox_files": "path string, arrived_at timestamp_ntz, content string",
    "archive_spots": "run string, spot_no bigint, seq string, qual string, len1 int",
    "short_reads": "library_id string, sample string, read_id string, mate tinyint, seq string, qual string",
    "long_reads": """
        library_id string, sample string, read_id string, start_time timestamp_ntz, seq string, qual string""",
    "draft_contigs": """
        library_id string, sample string, assembler string, subset string, contig_id string, header string,
        seq string""",
    "assemblies": "library_id string, sample string, contig_id string, header string, seq string",
    "sam_records": """
        library_id string, sample string, mate tinyint, line_no bigint, qname string, flag int, rname string,
        pos bigint, mapq int, cigar string, seq string, qual string, tags array<string>""",
    "gfa_lines": """
        library_id string, sample string, cluster_name string, stage string, line_no bigint, line string""",
}
