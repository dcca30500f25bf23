"""Text corpus preprocessing for language model training.

The operators expect documents with a bigint `doc_id` and a string `text`. Unless documented
otherwise, they all handle edge cases as follows:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Text is never truncated, regardless of length.
- Each row is a separate document, even if it is a duplicate or its `doc_id` is null.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name and contain nulls. Operators that add columns to the input
  overwrite existing columns of the same name; those that return a new table ignore extra columns.
"""
