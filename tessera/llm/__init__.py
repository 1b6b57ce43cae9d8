"""Corpus preparation for language-model training: one module per operation.

Nothing outside this package imports it. ``queries`` applies every operation
to the ``documents`` or ``pages`` table of a folder.
"""
