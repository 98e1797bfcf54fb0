"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

Each module implements one operator that takes and returns DataFrames. :mod:`roadledger.llm.jobs` applies them to a
directory of tables. Documents have ``doc_id`` (bigint) and ``text`` columns, and null text is treated as empty.
"""
