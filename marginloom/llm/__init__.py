"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with `doc_id` (integer) and `text` columns. Unless documented
otherwise, they return all rows with their output columns added, overwriting columns of the same name.
Null text is treated as empty, text is never truncated, and empty input produces an empty result.
"""
