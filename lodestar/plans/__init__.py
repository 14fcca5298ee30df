"""End-to-end analyses.

Every analysis is a function from input DataFrames to output DataFrames (no I/O),
plus a ``*_tables(spark, root)`` entry that reads the Parquet tables below a root
folder, and, for the headline jobs, a ``run_*`` command that reads the raw text
formats and writes tab-separated results.
"""
