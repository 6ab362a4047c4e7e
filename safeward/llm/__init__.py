"""Preparing text for training language models, as Spark jobs.

Each module holds one operator that takes and returns DataFrames;
:mod:`safeward.llm.queries` applies them to the tables of one folder. The rest
of the library does not import this subpackage.
"""
