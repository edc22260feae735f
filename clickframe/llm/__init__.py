"""Corpus preprocessing for LLM training: identification, deduplication, scanning, formatting and tokenization.

Document operators read the `doc_id` (integer) and `text` columns and follow these conventions:

- Null text is treated as an empty string. Text is processed in full, regardless of length.
- Reports have one row per input row, even for null ids or duplicate rows. They contain only `doc_id`
  and the operator's output columns, which avoids name collisions with other input columns.
- Filters (`keep_...`, `drop_...`) return the retained rows with all columns unchanged.
- Empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""
