"""Operators for preparing language-model training text at scale.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the tables of a data folder.
"""
