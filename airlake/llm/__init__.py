"""Operators that turn web pages and documents into training data for language models.

The rest of airlake does not depend on this package.
"""
