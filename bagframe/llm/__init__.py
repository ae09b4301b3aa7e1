"""Text preprocessing for language model training: filtering, deduplication, redaction, formatting and packing.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless noted otherwise:

- All input rows and columns are returned. An output column overwrites any input column with the same name.
- Null text is treated as an empty string, and empty input produces empty output.
- Rows with the same id and text are treated as one document and all receive the same result.
- "Earlier" means a smaller id. Null ids sort last, and ties on id are broken by the SHA-256 of the text.
- Texts are never truncated. A task holds a few megabytes of text in memory at a time, or a single longer text.
"""
