"""Text corpus preprocessing for language model training.

Operators take and return DataFrames; :mod:`searchrank.llm.jobs` runs each on a directory of input
tables. Nothing else in the library imports this package. All operators follow three conventions:

- Null text is treated as an empty string, and text is never truncated.
- Operators that add columns overwrite input columns with the same names and pass the rest
  through. All other operators ignore columns that they do not reference.
- Empty input produces an empty result with the usual schema.
"""
