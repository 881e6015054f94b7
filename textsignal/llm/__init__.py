"""Operators that turn a corpus of documents into training data for language models.

They share these conventions:

- Documents have the columns ``doc_id`` and ``text``. Null text is treated as an empty string.
- Every row is treated as a document, even if its id is null or duplicated.
- Operators that add columns overwrite existing columns of the same name and preserve the rest.
- Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""
