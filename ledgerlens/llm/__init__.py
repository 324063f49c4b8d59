"""Text operators for preparing language-model training data.

Each module holds one operator that works on a table of documents (or vectors)
and returns a DataFrame.  ``queries`` applies them to the tables of a folder.
"""
