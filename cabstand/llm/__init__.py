"""Operators that prepare text corpora for training language models. Nothing else in Cabstand depends on them."""
