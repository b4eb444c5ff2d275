"""Operators that prepare text corpora for language-model training.

Every operator is a function from DataFrames to a DataFrame (or to files in the
shared folder).  Documents are named by an integer id; the operators carry only
the id and what they need, so extra columns of the input, whatever their names,
never clash with columns that an operator makes.
"""
