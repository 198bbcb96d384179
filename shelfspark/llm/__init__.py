"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Each input row produces one output row, and an empty input produces an empty result.
- Null text is treated as an empty string. Texts are processed whole, so task memory scales with the longest text.
- A document is identified by its id and text. Rows that match on both are the same document and get the
  same result; different texts with the same id are different documents.
- Where order matters, documents are sorted by id with nulls last, then by text hash.
- Other columns are never read, regardless of their names. Operators that filter or rewrite documents
  pass them through.
"""
