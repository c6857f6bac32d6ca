"""Text corpus preprocessing for language model training: filtering, deduplication and encoding.

This package is optional. It depends on the library's shared operators, and nothing depends on it.
"""
