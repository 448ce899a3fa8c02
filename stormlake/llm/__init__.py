"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame with a string column ``text``. Operators that compare documents also
require ``doc_id``. The following rules apply in addition to those in each operator's docstring:

- Annotating operators return one row per input row, including duplicates. Other columns
  pass through, except that an output column replaces an input column of the same name.
- Ids may be null or duplicated. A document is identified by the composite key of id and text.
- Empty input produces an empty DataFrame with the same columns as non-empty input.
- Results do not depend on input partitioning or row order.
"""
