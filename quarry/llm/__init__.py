"""Operators for building language-model training corpora from document tables.

Each module holds one operator; :mod:`quarry.llm.queries` applies them to the
tables of a data folder with production parameters.
"""
