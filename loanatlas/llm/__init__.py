"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns.
They follow these conventions:

* Null text is treated as an empty string. Text is never truncated.
* Columns that an operator does not read pass through unchanged. An input column with the same
  name as an output column is overwritten; no other names are reserved.
* A null ``doc_id`` sorts last. Rows with the same id and text are treated as one document, and
  each of them receives that document's result.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
