"""Operators that turn a text corpus into training data: filter, deduplicate and tokenise.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns are
never read, so they cannot cause name collisions, and the ``drop_*`` functions return them
unchanged. Null text is treated as an empty string, texts are processed in full, and empty input
produces empty output.
"""
