"""Operators that prepare text for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies them
to the stored tables. Nothing outside this subpackage imports it.
"""
