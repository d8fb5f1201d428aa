"""Corpus preprocessing for language model training: cleaning, deduplication and tokenization.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Texts are never truncated. Null is treated as empty, and invalid UTF-8 bytes as U+FFFD.
- Each input row is one document. Rows with a null or duplicate ``doc_id``, even with identical
  text, are processed like any other and each get their own output row.
- Other columns are never read, so their names cannot collide. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

``jobs`` applies each operator to a directory of tables. The rest of Tocsin does not depend on this
package.
"""
