"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with `doc_id` and `text` columns; some also need `lang` or `source`. Unless
documented otherwise, an operator returns every input row with its output columns appended. An output column
overwrites an input column of the same name, and all other columns pass through unchanged, regardless of their names.
"""
