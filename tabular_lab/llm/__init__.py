"""Operators that prepare text for language models: tokenizers, filters, joins and archives.

Nothing outside this subpackage imports it. Every operator takes a DataFrame and the names of its
columns; ``jobs`` applies the operators to whole tables.
"""
