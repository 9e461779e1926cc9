"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- The output has one row per input row, so duplicate rows are preserved and empty input produces
  empty output.
- Row-wise operators return the input with their output columns added, overwriting input columns
  of the same name. Operators that compare rows return only ids and their output columns.
"""
