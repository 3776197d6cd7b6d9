"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; :mod:`loginlens.llm.jobs`
has the ready-made jobs over a folder of tables.
"""
