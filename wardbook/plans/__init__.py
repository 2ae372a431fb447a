"""Batch jobs that read input tables, run operators and write the results.

Each job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write
output also accept `output_dir`, which defaults to a new directory under spark.checkpoint.dir.
"""
