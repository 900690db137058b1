"""Streaming jobs for sequencing reads: FASTQ ingestion, short-read QC and long-read yield."""

from pyspark.sql import DataFrame, SparkSession

from strandloom.functions.sequences import is_well_formed_read
from strandloom.functions.sql import exprs, union_all
from strandloom.layout import READS_DIR
from strandloom.operators.long_qc import MIN_LENGTH
from strandloom.operators.short_qc import select_clean_reads, run_pair_qc, explode_pairs
from strandloom.scaling.checkpoints import checkpoint
from strandloom.scaling.skew import semi_join
from strandloom.schemas import ISOLATE_KEY, LONG_READ_KEY, PAIR_KEY, SHORT_READ_KEY
from strandloom.sources.deliveries import FolderDelivery, TableDelivery
from strandloom.sources.fastq import LINES_PER_RECORD, invalid_records, parse_fastq
from strandloom.sources.folders import Location
from strandloom.streaming.job import StreamingJob


class FastqArrivals(StreamingJob):
    """Ingests each new FASTQ file exactly once into the `reads`, `quarantine` and `ledger` tables.

    Input rows have `path` and `content` columns. If `project_dir` is set, only `path` is required, as produced by
    `stream_files`, and files of any size are read from that directory.
    """

    result_columns = """path string, valid_records bigint, invalid_records bigint, total_bases bigint,
                        longest_read bigint, status string"""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: Location,
        project_dir: Location | None = None,
    ):
        super().__init__(spark, state_dir)
        self.project_dir = project_dir

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Filter to FASTQ files in the reads directory and deduplicate by path."""
        is_fastq = (
            rf"startswith(path, '{READS_DIR}/') AND path RLIKE r'\.fastq(\.gz)?\z'"
        )
        return stream_df.where(is_fastq).dropDuplicates(["path"])

    def tables(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Parse the batch's files into valid reads, quarantined records and one ledger row per file."""
        delivery = (
            FolderDelivery(self.spark, self.project_dir)
            if self.project_dir
            else TableDelivery(batch_df)
        )
        records_df = checkpoint(parse_fastq(delivery.named(batch_df, LINES_PER_RECORD)))
        read_length_expr = "if(is_valid, bigint(octet_length(seq)), NULL)"
        ledger_df = (
            union_all(records_df, batch_df.select("path"))
            .groupBy("path")
            .agg(
                *exprs(
                    "count_if(is_valid) AS valid_records",
                    "count_if(NOT is_valid) AS invalid_records",
                    f"zeroifnull(sum({read_length_expr})) AS total_bases",
                    f"max({read_length_expr}) AS longest_read",
                    "CASE every(is_valid) WHEN true THEN 'ok' WHEN false THEN 'damaged' ELSE 'empty' END AS status",
                )
            )
        )
        reads_df = records_df.where("is_valid").select(
            "path", "record_no", "read_id", "seq", "qual"
        )
        return {
            "reads": reads_df,
            "quarantine": invalid_records(records_df),
            "ledger": ledger_df,
        }

    def _stored_result(self) -> DataFrame:
        return self.log.everything("ledger")


class ShortReadQc(StreamingJob):
    """Runs QC on each read pair once both mates have arrived and appends passing pairs to the `clean` table.

    The state store holds only read IDs. An unpaired read is appended to the `waiting` table once and is reprocessed
    only when its mate arrives.
    """

    _TOTALS = {
        "n_pairs": "1L",
        "clean_pairs": "bigint(passes1 AND passes2)",
        "half_pairs": "bigint(passes1 != passes2)",
        "failed_pairs": "bigint(NOT passes1 AND NOT passes2)",
        "clean_bases": "if(passes1 AND passes2, length1 + length2, 0L)",
    }
    result_columns = "library_id string, sample string, " + ", ".join(
        f"{name} bigint" for name in [*_TOTALS, "waiting_reads"]
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Filter to well-formed reads and deduplicate by read key."""
        return stream_df.where(is_well_formed_read()).dropDuplicates(SHORT_READ_KEY)

    def tables(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Return the batch's passing pairs (`clean`), unpaired reads (`waiting`) and metric deltas (`totals`)."""
        waiting_df = self.log.everything("waiting")
        read_dfs = [batch_df]
        if waiting_df is not None:
            read_dfs.append(semi_join(waiting_df, batch_df, PAIR_KEY))
        qc_df = checkpoint(run_pair_qc(union_all(*read_dfs)))
        is_unpaired = "seq1 IS NULL OR seq2 IS NULL"
        # Every read counts as waiting from its arrival until its complete pair goes through QC.
        deltas_df = union_all(
            batch_df.selectExpr(*ISOLATE_KEY, "1L AS waiting_reads"),
            qc_df.where(f"NOT ({is_unpaired})").selectExpr(
                *ISOLATE_KEY,
                "-2L AS waiting_reads",
                *(f"{expr} AS {name}" for name, expr in self._TOTALS.items()),
            ),
        )
        return {
            "clean": select_clean_reads(qc_df),
            "waiting": explode_pairs(qc_df.where(is_unpaired)).selectExpr(
                *SHORT_READ_KEY, "uncut_seq AS seq", "uncut_qual AS qual"
            ),
            "totals": self._summed(deltas_df),
        }

    def _stored_result(self) -> DataFrame:
        return self._summed(self.log.everything("totals"))

    def _summed(self, deltas_df: DataFrame) -> DataFrame:
        sum_exprs = (
            f"zeroifnull(sum({name})) AS {name}"
            for name in [*self._TOTALS, "waiting_reads"]
        )
        return deltas_df.groupBy(*ISOLATE_KEY).agg(*exprs(*sum_exprs))


class LongReadYield(StreamingJob):
    """Maintains each isolate's yield per clock hour in the `hours` table, updating past hours when reads are late."""

    output_mode = "update"
    result_columns = """library_id string, sample string, hour_start timestamp_ntz, n_reads bigint,
                        total_bases bigint, usable_bases bigint, cumulative_usable_bases bigint"""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate well-formed reads and aggregate read and base counts per isolate and hour."""
        # Avoid `date_trunc`: it converts through the session time zone, where some of these hours may not exist.
        hour_expr = "timestampadd(HOUR, hour(start_time), cast(date(start_time) AS timestamp_ntz)) AS hour_start"
        return (
            stream_df.where("start_time IS NOT NULL")
            .where(is_well_formed_read())
            .selectExpr(*LONG_READ_KEY, hour_expr, "octet_length(seq) AS bases")
            .dropDuplicates(LONG_READ_KEY)
            .groupBy(*ISOLATE_KEY, "hour_start")
            .agg(
                *exprs(
                    "count(*) AS n_reads",
                    "sum(bases) AS total_bases",
                    f"sum(if(bases >= {MIN_LENGTH}, bases, 0)) AS usable_bases",
                )
            )
        )

    def tables(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Return the hourly aggregates updated by this batch."""
        return {"hours": batch_df}

    def _stored_result(self) -> DataFrame:
        running_total_expr = "sum(usable_bases) OVER (PARTITION BY library_id, sample ORDER BY hour_start)"
        return (
            self.log.everything("hours", "batch")
            .groupBy(*ISOLATE_KEY, "hour_start")
            .agg(
                *exprs(
                    "max_by(struct(n_reads, total_bases, usable_bases), batch) AS latest"
                )
            )
            .select(*ISOLATE_KEY, "hour_start", "latest.*")
            .selectExpr("*", f"{running_total_expr} AS cumulative_usable_bases")
        )
