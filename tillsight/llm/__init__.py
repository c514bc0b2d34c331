"""Text preprocessing for LLM training: filtering, deduplication, mixing, sharding, tokenisation and search.

Document operators read the ``doc_id`` (integer) and ``text`` columns and ignore all others, regardless of name.
Null text is treated as empty. IDs may be duplicated or null; each operator documents how it handles those cases.
Nothing else in the library imports this package.
"""
