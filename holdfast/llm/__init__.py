"""Text preprocessing for LLM training: extraction, filtering, deduplication, masking and packing.

Documents are DataFrames with a `text` column, plus a `doc_id` where rows need a unique key.
Operators that add columns overwrite any with the same name and pass all others through.
"""
