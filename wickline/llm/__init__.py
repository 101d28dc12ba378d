"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Other
columns pass through, except that an output column overwrites an input column of the same name. Null
text is treated as an empty string, and an empty input produces an empty result.
"""
