"""Preparing text corpora for language-model training.

Each module holds one operation on a DataFrame of documents or pages, with its
own general interface; :mod:`batchwork.llm.queries` applies them to a folder
of tables.  Words are maximal runs of characters other than the six ASCII
blanks (space, tab, line feed, vertical tab, form feed, carriage return).
"""
