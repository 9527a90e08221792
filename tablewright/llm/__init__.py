"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and search.

Operators accept any DataFrame and the names of the columns to process. Unless documented otherwise, they preserve all
input rows and add their output columns, overwriting input columns with the same name. ``jobs`` runs the operators on
a data directory. Nothing else in the library depends on this package.
"""
