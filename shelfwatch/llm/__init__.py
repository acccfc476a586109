"""Preparing text for training language models: formatting, deduplication, filtering and packing.

Every operator takes DataFrames and returns DataFrames. Texts are read whole; work that needs more
than a column expression runs on Arrow batches inside Spark tasks.
"""
