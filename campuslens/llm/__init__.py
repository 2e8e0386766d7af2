"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface; ``queries`` holds
the thin functions that apply the operators to a folder of tables.
"""
