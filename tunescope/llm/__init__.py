"""Operators that prepare text, pages, conversations and vectors for training language models.

Every operator takes DataFrames and returns one; Spark partitions and shuffles the work, and
numpy or Arrow code runs on bounded batches inside tasks. ``queries`` applies each operator
to the stored tables with production parameters.
"""
