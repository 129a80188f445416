"""Preparation of text corpora for training language models.

Each module holds one operator, a function from DataFrames to DataFrames with
parameters of its own, and the ``run_<name>(spark, data_dir)`` job that applies
it to a whole table of a data folder.
"""
