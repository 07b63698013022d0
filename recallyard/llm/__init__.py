"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with an integer `doc_id` column and a `text` column. Unless documented
otherwise, it returns one row per input row, including duplicates, with all input columns. An output
column replaces an input column of the same name, as in `withColumn`. Null text is treated as an
empty string, and empty input produces an empty result.
"""
