"""Readers and writers for intermediate Parquet tables and for sequencing text formats used as input and output."""
