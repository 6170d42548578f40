"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Every operator takes DataFrames, reads only its documented columns and returns its own output
columns, so extra input columns never collide with its results. ``queries`` applies the operators
to a directory of tables.
"""
