"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator and, at its end, the query that applies it to
the tables of a folder.  Operators take DataFrames and return DataFrames, work
on whole texts, and state in their docstrings what they return for null or
empty texts, repeated rows and empty tables.
"""
