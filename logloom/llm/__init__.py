"""Text corpus preprocessing for language-model training: extraction, filtering, deduplication and tokenisation.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and return every
input row with result columns added. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated. Empty input produces empty output.
- Rows with the same id and text count as one document: they are not duplicates of each other and get the same results.
- A row with a null id is never compared with other rows, so nothing in it is removed as a duplicate of them.
- Other columns pass through unchanged, including nulls. A column with the same name as a result column is overwritten.
"""
