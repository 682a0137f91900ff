"""Batch jobs that write, validate and publish tables.

Each entry point takes a SparkSession, a data directory and an output directory, and returns its
main result read back from storage. Without an output directory, it writes to scratch space that is
removed when the application exits.
"""
