"""Operators that prepare a text corpus for training a language model.

Every operator takes DataFrames and returns a DataFrame. Unless documented otherwise, the output has one row per
input row and preserves all input columns. Input columns with the same name as an output column are overwritten.
"""
