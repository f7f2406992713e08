"""Operators that prepare text corpora for training language models.

Each module holds one operator as plain ``DataFrame -> DataFrame`` or column
functions; ``queries`` applies them to the ``documents``, ``pages`` and
``benchmark`` tables of a data folder.
"""
