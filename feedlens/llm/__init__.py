"""Preparation of language-model training data: tokens, filters, deduplication and packing.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to a folder of tables.  Nothing else in the library imports this
package.

Columns are named by argument where an operator reads them, and an operator
selects just those, so further columns of the input never clash with the ones
it returns.
"""
