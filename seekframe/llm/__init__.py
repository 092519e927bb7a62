"""Operators that turn a raw text corpus into training data for language models.

Unless an operator says otherwise, it reads ``doc_id`` and ``text`` from any DataFrame and follows these rules:

* A null text is an empty text, and every text is processed whole.
* Every input row gives one output row, also if rows or ids repeat or an id is null. No rows in, no rows out.
* Other columns pass through. One that has the name of a result column is replaced by it.
* A task holds a few megabytes of text at a time, or one document if that is longer.
"""
