"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over DataFrames of documents, pages or chat
turns. Tables are Parquet folders, paths are arguments, and everything that is
written between steps goes to the session's shared checkpoint folder.
"""
