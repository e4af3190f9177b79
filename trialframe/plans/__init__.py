"""The clinical derivations and the runnable jobs built on them.

Derivations take DataFrames; each ``*_job(spark, folder)`` function reads the
study tables it needs from a folder and returns its result DataFrame.
"""
