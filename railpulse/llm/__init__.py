"""Operators that prepare text and vectors for language-model training.

Every operator takes DataFrames and returns a DataFrame; ``queries`` applies them
to a folder of tables.
"""
