"""Operators that prepare large text and vector collections for model training.

Each module holds one operator with its own DataFrame interface; ``queries``
applies them to the landed tables.  Nothing outside this package imports it.
"""
