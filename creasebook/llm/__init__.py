"""Text corpus preparation for LLM training: filtering, deduplication, mixing and export.

Operators take documents with ``doc_id`` and ``text`` columns and read no others unless documented.
Reporting operators return only their own columns, and filtering operators preserve the input
schema, so input column names never collide with the ones an operator generates.
"""
