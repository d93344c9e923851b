"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take DataFrames with `doc_id` and `text` columns. The `jobs`
module runs each operator on a folder of tables. Nothing else in the library imports this package.

By default, operators treat null text as an empty string, process every row independently
(including duplicates and rows with null ids), ignore extra input columns regardless of name, and
return an empty DataFrame with the usual schema for empty input.
"""
