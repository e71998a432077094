"""Operators for preparing language-model training corpora.

Every operator takes and returns DataFrames (or paths of files that it wrote
under the session's shared folder) and can be used on its own; ``queries``
binds them to the tables under one folder.
"""
