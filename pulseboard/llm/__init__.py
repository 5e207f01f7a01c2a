"""Operators for preparing language-model training data.

Each module holds one operator; ``queries`` applies them to a folder of
tables (documents, pages, embeddings, labels).  Nothing outside this
subpackage imports it.
"""
