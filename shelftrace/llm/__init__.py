"""Operators that turn a raw corpus into training data for language models.

They share these conventions:

- Null text is treated as empty. A null id, language or source is treated as a regular value.
- An operator reads only the columns it names, so other input columns never collide with its own.
- A report has one row per input row, including duplicates, unless its docstring says otherwise.
- A function that filters documents returns them with all their columns unchanged.
"""
