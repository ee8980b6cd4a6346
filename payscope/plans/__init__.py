"""Batch jobs and reports.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write output also take an output directory, which defaults to a new directory in shared storage.
"""
