"""Operators that turn large document tables into language-model training data."""
