"""Preparing text for language-model training: filters, duplicates, tokens, packing.

Every operator takes DataFrames and returns one; the query functions beside
them read a folder of tables. Nothing outside this package imports it.
"""
