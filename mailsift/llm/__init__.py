"""Preparing text corpora for language-model training: filters, de-duplication, tokens, archives.

Each module holds one operator as functions from DataFrames to DataFrames; ``queries`` applies
each of them to a folder of tables. Nothing else in the library imports this package.
"""
