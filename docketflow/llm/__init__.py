"""Operators that prepare web and text corpora for training language models."""
