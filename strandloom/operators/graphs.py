"""Parse and validate GFA sequence graphs, and summarize their segments, links and paths."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, when

from strandloom.functions.sequences import (
    is_well_formed_contig,
    concat_in_order,
    reverse_complement,
    ascii_upper,
)
from strandloom.functions.sql import exprs, union_all
from strandloom.scaling.checkpoints import checkpoint
from strandloom.scaling.components import connected_components
from strandloom.scaling.skew import attach, with_row_number
from strandloom.schemas import GRAPH_KEY, GRAPH_LINE_KEY, ISOLATE_KEY

_SEGMENT_KEY = [*GRAPH_KEY, "name"]


def parse_gfa_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate S, L and P lines and parse them into `fields`, a segment `seq` and a validation `status`.

    The status is malformed, duplicate (an earlier line has the same name), dangling (references an unknown
    segment) or ok.
    """
    field_sql = [f"get(fields, {index})" for index in range(6)]
    well_formed_sql = rf"""{field_sql[1]} != '' AND CASE record_type
        WHEN 'S' THEN seq IS NOT NULL
        WHEN 'L' THEN {field_sql[2]} IN ('+', '-') AND {field_sql[3]} != '' AND {field_sql[4]} IN ('+', '-') AND {field_sql[5]} = '0M'
        ELSE forall(split({field_sql[2]}, ','), step -> step RLIKE r'(?s)\A.+[+-]\z') END"""
    segment_refs_sql = f"""CASE record_type WHEN 'L' THEN array({field_sql[1]}, {field_sql[3]})
        WHEN 'P' THEN array_distinct(transform(split({field_sql[2]}, ','), step -> left(step, length(step) - 1))) END"""
    records = checkpoint(
        lines.dropDuplicates(GRAPH_LINE_KEY)
        .selectExpr(*GRAPH_LINE_KEY, r"split(line, '\t') AS fields")
        .selectExpr(
            "*", f"{field_sql[0]} AS record_type", f"{field_sql[1]} AS record_name"
        )
        .where("record_type IN ('S', 'L', 'P')")
        .withColumn(
            "seq", when(is_well_formed_contig(field_sql[2]), ascii_upper(field_sql[2]))
        )
        .selectExpr("*", f"({well_formed_sql}) IS TRUE AS well_formed")
    )
    well_formed_records = records.where("well_formed")
    record_key = [*GRAPH_KEY, "record_type", "record_name"]
    first_lines = (
        well_formed_records.where("record_type != 'L'")
        .groupBy(*record_key)
        .agg(expr("min(line_no) AS first_line"))
    )
    dangling_lines = (
        well_formed_records.selectExpr(
            *GRAPH_LINE_KEY,
            "'S' AS record_type",
            f"explode({segment_refs_sql}) AS record_name",
        )
        .join(first_lines, record_key, "left_anti")
        .selectExpr(*GRAPH_LINE_KEY, "true AS dangles")
        .distinct()
    )
    status_sql = """CASE WHEN NOT well_formed THEN 'malformed' WHEN line_no > first_line THEN 'duplicate'
                     WHEN dangles THEN 'dangling' ELSE 'ok' END"""
    return (
        records.join(first_lines, record_key, "left")
        .join(dangling_lines, GRAPH_LINE_KEY, "left")
        .selectExpr(
            *GRAPH_LINE_KEY,
            "record_type",
            "record_name",
            f"{status_sql} AS status",
            "fields",
            "seq",
        )
    )


def expand_record_fields(records: DataFrame) -> DataFrame:
    """Expand the fields of parsed lines into columns, which are null for invalid records."""
    column_specs = {
        "seq": ("S", "seq"),
        "from_strand": ("L", "fields[2]"),
        "to_name": ("L", "fields[3]"),
        "to_strand": ("L", "fields[4]"),
        "n_steps": ("P", "bigint(size(split(fields[2], ',')))"),
    }
    return records.selectExpr(
        "* EXCEPT (fields, seq)",
        *(
            f"if(status = 'ok' AND record_type = '{record_type}', {sql}, NULL) AS {name}"
            for name, (record_type, sql) in column_specs.items()
        ),
    )


def segments(records: DataFrame) -> DataFrame:
    """Return the `name` and uppercase `seq` of each valid segment."""
    return _filter_valid_records(records, "S").selectExpr(
        *GRAPH_KEY, "record_name AS name", "seq"
    )


def links(records: DataFrame) -> DataFrame:
    """Return the valid links as written, without canonicalizing or deduplicating them."""
    columns = ["from_name", "from_strand", "to_name", "to_strand"]
    return _filter_valid_records(records, "L").selectExpr(
        *GRAPH_KEY,
        *(f"get(fields, {i}) AS {name}" for i, name in enumerate(columns, 1)),
    )


def path_steps(records: DataFrame) -> DataFrame:
    """Explode each valid path into one row per step, including the next step's segment and strand."""
    return (
        _filter_valid_records(records, "P")
        .selectExpr(
            *GRAPH_KEY, "record_name AS path_name", "split(get(fields, 2), ',') AS here"
        )
        .selectExpr("*", "slice(here, 2, size(here)) AS next")
        .selectExpr(
            *GRAPH_KEY,
            "path_name",
            "posexplode(arrays_zip(here, next)) AS (step_no, step)",
        )
        .selectExpr(
            "* EXCEPT (step)",
            "left(step.here, length(step.here) - 1) AS name",
            "right(step.here, 1) AS strand",
            "left(step.next, length(step.next) - 1) AS next_name",
            "right(step.next, 1) AS next_strand",
        )
    )


def build_path_sequences(records: DataFrame) -> DataFrame:
    """Build each path's sequence and count the transitions between steps that have no matching link."""
    segment_strands = segments(records).withColumn("turned", reverse_complement("seq"))
    return (
        path_steps(records)
        .selectExpr(
            "*",
            f"nvl2(next_name, {_canonical_link_ends_sql('name', 'strand', 'next_name', 'next_strand')}, NULL) AS ends",
        )
        .join(
            _distinct_links(records).selectExpr("*", "true AS linked"),
            [*GRAPH_KEY, "ends"],
            "left",
        )
        .join(segment_strands, _SEGMENT_KEY)
        .groupBy(*GRAPH_KEY, "path_name")
        .agg(
            expr("count(*) AS n_steps"),
            concat_in_order("if(strand = '+', seq, turned)", "step_no").alias("seq"),
            *exprs(
                "sum(octet_length(seq)) AS path_length",
                "count(next_name) - count(linked) AS missing_links",
            ),
        )
    )


def graph_components(records: DataFrame) -> DataFrame:
    """Return each graph's connected components with their segment, base, link and dead-end counts."""
    unique_links = checkpoint(_distinct_links(records))
    labels = connected_components(
        unique_links.selectExpr(*GRAPH_KEY, "ends[0].name AS a", "ends[1].name AS b"),
        GRAPH_KEY,
    )
    combined = union_all(
        segments(records).selectExpr(*_SEGMENT_KEY, "octet_length(seq) AS bases"),
        unique_links.selectExpr(*GRAPH_KEY, "posexplode(ends) AS (end_no, end)").select(
            *GRAPH_KEY, "end.*", "end_no"
        ),
        labels.withColumnRenamed("node", "name"),
    )
    return (
        combined.groupBy(*_SEGMENT_KEY)
        .agg(
            *exprs(
                "coalesce(max(component), name) AS component_id",
                "max(bases) AS bases",
                "count_if(end_no = 0) AS n_links",
                "int(count_if(is_right) = 0) + int(count_if(NOT is_right) = 0) AS dead_ends",
            )
        )
        .groupBy(*GRAPH_KEY, "component_id")
        .agg(
            *exprs(
                "count(*) AS n_segments",
                "sum(bases) AS total_bases",
                "sum(n_links) AS n_links",
                "sum(dead_ends) AS dead_ends",
            )
        )
    )


def combine_cluster_graphs(records: DataFrame) -> DataFrame:
    """Combine the segments of each isolate's final graphs into one numbered assembly, with topology and totals."""
    final_records = records.where("stage = 'final'")
    self_loop_flags = (
        links(final_records)
        .selectExpr("*", "explode(array(from_name, to_name)) AS name")
        .groupBy(*_SEGMENT_KEY)
        .agg(
            expr("every(from_name = to_name AND from_strand = to_strand) AS only_loops")
        )
    )
    contigs = segments(final_records).join(self_loop_flags, _SEGMENT_KEY, "left")
    contigs = contigs.selectExpr(
        *ISOLATE_KEY,
        "cluster_name",
        "name AS segment_name",
        "seq",
        "bigint(octet_length(seq)) AS contig_length",
        "CASE WHEN only_loops THEN 'circular' WHEN NOT only_loops THEN 'tangled' ELSE 'linear' END AS topology",
    )
    numbered = with_row_number(
        contigs,
        ISOLATE_KEY,
        [desc("contig_length"), "cluster_name", "segment_name"],
        "number",
    )
    totals = numbered.groupBy(*ISOLATE_KEY).agg(
        *exprs(
            "sum(contig_length) AS assembly_bases",
            "count(*) AS assembly_unitigs",
            "count(*) = count(DISTINCT cluster_name) AS fully_resolved",
        )
    )
    return attach(numbered, totals, ISOLATE_KEY).selectExpr(
        *ISOLATE_KEY,
        "int(number) AS contig_no",
        "* EXCEPT (library_id, sample, number)",
    )


def _filter_valid_records(records: DataFrame, record_type: str) -> DataFrame:
    return records.where(f"status = 'ok' AND record_type = '{record_type}'")


def _canonical_link_ends_sql(
    from_name: str, from_strand: str, to_name: str, to_strand: str
) -> str:
    """Return SQL for the two segment ends that a link joins, in a canonical, strand-independent order."""
    return f"""sort_array(array(struct({from_name} AS name, {from_strand} = '+' AS is_right),
                                struct({to_name} AS name, {to_strand} = '-' AS is_right)))"""


def _distinct_links(records: DataFrame) -> DataFrame:
    ends_sql = _canonical_link_ends_sql(
        "from_name", "from_strand", "to_name", "to_strand"
    )
    return links(records).selectExpr(*GRAPH_KEY, f"{ends_sql} AS ends").distinct()
