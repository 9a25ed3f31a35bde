"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames and leaves the whole corpus distributed.
Nothing outside this subpackage imports it.
"""
