"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package, so a study-only installation
can leave it out.
"""
