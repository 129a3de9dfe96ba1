"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of texts, urls or vectors;
:mod:`pitchlink.llm.queries` applies them to the tables of a source folder.
"""
