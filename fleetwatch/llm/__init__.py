"""Preparation of text corpora for language-model training, as Spark jobs.

One module per operation; ``jobs`` holds the complete jobs over a folder of
tables.  Operators take and return DataFrames, keep every row of their input
unless removing rows is their purpose, and work on whole texts.
"""
