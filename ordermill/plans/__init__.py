"""Batch jobs that write to a topic or a warehouse.

Each job takes its inputs and outputs as arguments. A companion query function takes ``(spark, data_dir)``,
runs the job on that data directory with outputs in a scratch directory, and returns what was written.
"""
