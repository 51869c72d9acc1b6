"""Jobs that turn a raw text corpus into training data for language models.

Every operator takes and returns DataFrames with the columns of a document
table: ``doc_id``, ``text``, ``source``, ``lang`` (names are parameters where
a job may need others). Nothing else in the library imports this package.
"""
