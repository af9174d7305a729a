"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and a thin query
``(spark, data_dir) -> DataFrame`` that applies it to a folder of tables.
Nothing outside this package imports it.
"""
