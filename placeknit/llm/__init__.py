"""Text corpus preprocessing for language model training.

Each operator takes DataFrames with the columns listed in its docstring, usually ``doc_id`` and ``text``.
Other columns are ignored or passed through, regardless of their names. Null text is treated as empty,
text is never truncated, and empty input produces empty output.
"""
