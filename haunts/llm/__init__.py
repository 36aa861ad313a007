"""Operators that prepare a text corpus for training language models.

They take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- there is one output row per input row, even for duplicate rows and null or duplicate ``doc_id`` values;
- empty input produces an empty result with the usual schema;
- other columns are never read. An operator that adds columns replaces those of the same name and keeps the rest.
"""
