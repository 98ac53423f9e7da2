"""Readers and writers for the raw inputs and the cleaned area tables."""

from emberscope.sources.tables import RAW_SCHEMAS, Inputs, read_raw
from emberscope.sources.delimited import read_area_csv, write_area_csv

__all__ = ["RAW_SCHEMAS", "Inputs", "read_raw", "read_area_csv", "write_area_csv"]
