"""Prepare web pages and documents as training data for language models.

Every operator takes and returns DataFrames; `jobs` applies each to a data folder. Unless documented
otherwise, an operator returns one row per input row, including duplicates, and adds its output
columns to the input columns. An output column overwrites any input column with the same name.
"""
