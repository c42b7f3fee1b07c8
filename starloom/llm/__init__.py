"""Operators for preparing language-model training text: scoring, filtering, de-duplication,
mixing and sharding of document tables.

Each operator module takes DataFrames; :mod:`starloom.llm.queries` applies them to the tables
of one folder.
"""
