"""Readers and writers: stored tables, CSV files, raw text lines and report
text folders."""

from marquee.sources.csv import csv_header_scan, csv_positional_scan, write_csv, write_csv_lines
from marquee.sources.reports import report_line, report_lines, write_text_report
from marquee.sources.tables import read_table, write_table
from marquee.sources.text import (
    drop_header_lines,
    read_line_files,
    split_fields,
    split_line,
    text_line_scan,
    write_line_files,
)

__all__ = [
    "csv_header_scan",
    "csv_positional_scan",
    "drop_header_lines",
    "read_line_files",
    "read_table",
    "report_line",
    "report_lines",
    "split_fields",
    "split_line",
    "text_line_scan",
    "write_csv",
    "write_csv_lines",
    "write_line_files",
    "write_table",
    "write_text_report",
]
