"""Preparing text corpora for language-model training: scoring, cleaning, de-duplication, archiving and mixing.

Every operator is a function from DataFrames to a DataFrame, and each module
ends with a ``run_<name>(spark, data_dir)`` that applies it to a folder of
Parquet tables. Nothing outside this package imports it.
"""
