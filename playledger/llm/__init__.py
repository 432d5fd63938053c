"""Text corpus preprocessing for language model training.

Operators take a DataFrame of *documents*: a bigint ``doc_id``, a string ``text`` and any other
columns. Unless an operator documents otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Text is never truncated, regardless of length.
- An output column overwrites any input column of the same name. Other input columns do not
  affect the result.
- Empty input produces an empty result.

Nothing else in the library imports this package.
"""
