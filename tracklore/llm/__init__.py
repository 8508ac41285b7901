"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. The operators are the
modules of this package; ``kernels`` holds the array code that some of them run inside tasks.
Nothing else in the library depends on this package.
"""
