"""Preparation of text and vector corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
:mod:`ledgerline.llm.queries` applies the operators to whole tables.  Nothing
else in the library imports this package.
"""
