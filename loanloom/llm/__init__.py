"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated. Task memory scales with the longest text, never with
  the size of the corpus or of a group.
- IDs may be null or duplicated. Per-document results have one row per input row, including duplicates.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored. When passed through, they are overwritten by any output column of the same name.

Nothing else in the library depends on this package.
"""
