"""Operators that turn a text corpus into training data for language models.

Documents are rows with a `text` column and, where an operator requires it, an integer `doc_id`.
Unless documented otherwise, an operator preserves all input rows (including duplicates) and columns
and appends its output columns. An output column overwrites any input column of the same name; no
other names are reserved. When text is split into characters or words, invalid UTF-8 bytes are
decoded as U+FFFD; the text itself is passed through unchanged.

Nothing else in the library depends on this package.
"""
