"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Both may
contain duplicates or nulls; each operator's docstring describes how such rows are handled.
Operators that return documents pass all other columns through, except that an added column
overwrites an input column of the same name. ``jobs`` runs each operator on a data directory.

The rest of riskloom does not depend on this package.
"""
