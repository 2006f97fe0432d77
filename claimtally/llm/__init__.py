"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and texts are never truncated;
- ids may be null or duplicated, and every input row, including duplicates, gets its own result;
- extra columns pass through, but are overwritten by result columns of the same name;
- an empty corpus produces an empty result.

Nothing else in the library depends on this package.
"""
