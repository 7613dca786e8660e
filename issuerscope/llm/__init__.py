"""Operators that prepare text for language-model training.

Every operator takes a DataFrame and names its key and text columns, reads
only those, and returns columns of its own, so other columns of the input
never clash with it.
"""
