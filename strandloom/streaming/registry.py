"""Streaming jobs that track assembly inputs: new specimens and isolates with a complete set of reads."""

from pyspark.sql import DataFrame

from strandloom.functions.sql import exprs
from strandloom.operators.curation import (
    SHEET_KEY,
    SHEET_VALUE_COLUMNS,
    build_sample_sheets,
    earliest_sheet_rows,
)
from strandloom.schemas import TARGET_KEY
from strandloom.sources.folders import Location
from strandloom.streaming.job import StreamingJob


class SampleRegistry(StreamingJob):
    """Curates each incoming export and inserts specimens that are not yet in the `registry` table.

    An export must not be split across micro-batches or arrive after a newer export.
    """

    result_columns = (
        ", ".join(f"{name} string" for name in [*SHEET_KEY, *SHEET_VALUE_COLUMNS])
        + ", export_id bigint"
    )

    def tables(self, batch_df: DataFrame) -> dict[str, DataFrame]:
        """Return the batch's earliest row for each specimen that is not already registered."""
        sheet_df = earliest_sheet_rows(build_sample_sheets(batch_df))
        registry_df = self.log.everything("registry")
        return {
            "registry": (
                sheet_df
                if registry_df is None
                else sheet_df.join(registry_df, SHEET_KEY, "left_anti")
            )
        }

    def _stored_result(self) -> DataFrame:
        return self.log.everything("registry")
