"""Text corpus preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Operators read fixed input columns, such as `doc_id` and `text`, and ignore all others unless
documented otherwise, so extra columns cannot collide with internal ones. Nothing else in the library
imports this package.
"""
