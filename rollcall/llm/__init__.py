"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames. ``jobs`` applies them to the
tables of a folder. Texts reach Python as Arrow buffers and are handled with
numpy in pieces of about a megabyte, so memory doesn't grow with a partition.
"""
