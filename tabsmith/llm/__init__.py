"""Operators that clean, measure and lay out text, vectors and web pages for model training."""
