"""Text corpus preprocessing for language-model training.

Covers filtering (``toxicity``), deduplication (``exact_dedup``, ``line_dedup``, ``near_dedup``,
``embedding_dedup``), dataset assembly (``mixing``, ``sharding``, ``chat``) and tokenisation (``bpe``,
``token_counts``). Ids are integers. Most operators scan their input more than once, so pass them
a materialized table. Nothing outside this package imports it.
"""
