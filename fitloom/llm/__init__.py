"""Text corpus preparation for language model training.

Operators take documents as a DataFrame with ``doc_id`` and ``text``. All other columns pass through
unchanged, unless an output column of the same name overwrites them.
Nothing else in the library depends on this package.
"""
