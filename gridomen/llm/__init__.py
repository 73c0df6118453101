"""Operators that turn web pages and raw documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
null text is treated as empty, null ids are preserved and sort last, each input row produces an
output row, and empty input produces empty output. Other input columns never affect the result.
When they are passed through, an output column overwrites any input column of the same name.
"""
