"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise:

- Null text is treated as empty, and texts are never truncated.
- The output has one row per input row, so duplicate rows and null `doc_id` values are preserved.
- Extra columns, regardless of name, are ignored by reporting operators and passed through unchanged by
  operators that filter or rewrite documents.
- Empty input produces an empty result with the usual schema.
"""
