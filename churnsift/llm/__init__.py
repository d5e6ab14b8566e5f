"""Text corpus preprocessing for language model training.

Each operator takes DataFrames and documents how it handles nulls, empty strings and duplicate
rows. Operators select only the columns they need, so extra columns never cause name collisions.
Empty input produces empty output. `jobs` applies the operators to the tables in a data directory.
"""
