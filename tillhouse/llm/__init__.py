"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Its operators take *documents*: a DataFrame with a
bigint ``doc_id`` and a string ``text``. They all handle edge cases the same way:

* Null text is treated as an empty string. Input text is never truncated, regardless of length.
* IDs may be null or duplicated. A document is identified by its ID and text together; null IDs sort first.
* Other columns are never read. Operators that return documents pass them through regardless of
  name, except that a column added by the operator overwrites an existing one with the same name.
* Empty input produces an empty result with the usual schema.
"""
