"""Operators that prepare a text corpus for training language models.

*Documents* are rows with `doc_id bigint` and `text string`. Per-document operators add result
columns to their input: existing columns pass through unless a result column of the same name
overwrites them, and duplicate rows are preserved. Cross-document operators describe their output in
their docstrings. Every operator processes full texts and returns empty output for empty input.

The rest of the library does not depend on this package.
"""
