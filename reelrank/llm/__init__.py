"""Operators that turn a table of documents into training data for a language model.

A documents table has ``doc_id`` and ``text`` columns. Unless an operator states otherwise:

* Null text is treated as empty, and long texts are never truncated.
* Every row is a separate document, even if its id is null or the row is a duplicate. Where order matters, documents
  are sorted by ascending id, nulls last, with ties broken by the SHA-256 of the text.
* Extra columns pass through regardless of their contents, unless an output column of the same name overwrites them.
* Empty input produces empty output with the usual schema.

Nothing outside this package depends on it.
"""
