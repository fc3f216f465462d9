"""Operators that prepare text for training and auditing language models.

Each module holds one operator with its own interface over any DataFrame;
``corpus_jobs`` applies them to the tables of a data folder.
"""
