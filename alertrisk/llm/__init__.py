"""Prepare text corpora for training language models: filter, deduplicate, redact, tokenize and pack.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, each follows
these rules:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- Every input row is processed, including duplicates and rows with a null id. Null ids sort last.
- Empty input produces an empty result with the usual schema.
- Other columns never affect the result. An operator that returns its input columns passes them through
  unchanged, overwriting only those with the same name as one of its output columns.
"""
