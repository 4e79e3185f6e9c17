"""Operators of a language-model training-data pipeline.

Each module holds one operator with its own interface and, at its end, the
job that applies it to a stored table. Nothing else in the library imports
this package.
"""
