"""Operators that turn a raw text corpus into training data for language models.

This package is separate from the price jobs: it reuses their generic helpers, and nothing else
in the library imports it. See ``README.md`` in this directory for a description of each operator.
"""
