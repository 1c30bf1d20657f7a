"""Corpus preprocessing for language model training: filtering, deduplication, mixing, archives and token files.

Every operator takes its input column names as arguments and ignores all other columns, regardless of name. Ids are
integers. Rows with a null id are dropped, since results could not reference them, and null text is treated as empty.
"""
