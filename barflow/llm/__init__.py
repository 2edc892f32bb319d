"""Text operators for preparing language-model training data.

Each module holds one operator over whole corpora as DataFrames; ``jobs`` runs
them on the standard tables.  Nothing else in barflow imports this package.
"""
