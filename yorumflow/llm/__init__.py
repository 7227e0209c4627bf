"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface, and a function
``(spark, folder)`` that applies it to the ``documents`` table in that folder.
A document is a row with ``doc_id`` and ``text``.  A null text counts as empty.
Other columns of the input never take part, so their names cannot clash.
"""
