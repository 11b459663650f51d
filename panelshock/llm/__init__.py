"""Operators that prepare text corpora for training: personal data, benchmark
leaks, token counts, secrets, near duplicates, byte-pair encoding, quality
rules, language identification, page text and URL rules.

Each operator lives in a module of its own and works on any DataFrame with an
id and a text column; ``queries`` applies them to the tables of a data folder.
"""
