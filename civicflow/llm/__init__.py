"""Operators that turn a raw document corpus into training data: filters, deduplication, sketches, sharding, packing.

Nothing outside this package imports it.  Every operator takes and returns DataFrames; ``queries`` applies each one
to the tables of a data folder.
"""
