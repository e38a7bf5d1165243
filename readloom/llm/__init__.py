"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with a bigint ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- null text is treated as empty, invalid UTF-8 is treated as U+FFFD, and texts are never truncated;
- there is one output row per input row, including duplicate rows and rows with a null ``doc_id``;
- other input columns are ignored, regardless of their names;
- empty input produces an empty result with the usual output schema.
"""
