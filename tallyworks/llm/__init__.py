"""Operators that turn a raw text corpus into training data for a language model.

Operators read the ``doc_id`` and ``text`` columns and ignore all others. ``queries`` applies each
operator to a data directory. The rest of the library does not depend on this subpackage.
"""
