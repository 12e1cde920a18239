"""Operators that prepare text corpora for training language models.

Each module holds one operator as plain functions ``DataFrame -> DataFrame``;
``jobs`` applies them to whole tables.
"""
