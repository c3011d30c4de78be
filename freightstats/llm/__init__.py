"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator. Operators take DataFrames and column names;
``queries`` applies them to the tables of a dataset folder.
"""
