"""Text corpus preprocessing for language model training.

Operators take a ``documents`` DataFrame with an integer ``doc_id`` and a ``text`` column. They select the required
columns first to avoid name collisions with other input columns. Nothing else in the library imports this package.
"""
