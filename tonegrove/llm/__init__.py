"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames. `queries` applies them to a directory of tables. The
rest of the library does not depend on this package.
"""
