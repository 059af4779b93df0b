"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name, but are overwritten by output columns of the same name.
- Operators that score or assign rows process every row regardless of its id. Operators that compare documents
  require ids: they drop rows with a null id and deduplicate the rest by id (``deduplicate_by_id``).
"""
