"""Operators that turn a corpus into training data for language models.

All operators take DataFrames with ``doc_id`` and ``text`` columns and follow these conventions:

- Rows with a null ``doc_id`` cannot be referenced and are dropped from every result.
- Null text is treated as an empty string. Texts are never truncated.
- Empty input produces an empty result with the usual schema.
- Where input columns pass through, an output column replaces an input column of the same name.
  No other column names are reserved.

Each operator's docstring describes how it breaks ties and handles duplicate rows.
"""
