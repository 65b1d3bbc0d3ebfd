"""Operators that prepare text for training language models: filtering, dedup, tokens and mixing.

Every operator takes a DataFrame (or the location of a table) with an id and a text column and
returns a DataFrame. Texts are always read whole; a null text counts as empty.
"""
