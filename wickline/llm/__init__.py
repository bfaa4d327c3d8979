"""Text corpus preparation for language models: filtering, deduplication, mixing and tokenization.

Nothing else in wickline depends on this subpackage. Its operators share these conventions:

- Each text is processed in full, and a null text is treated as an empty string.
- An operator that adds columns overwrites input columns of the same name and preserves all others.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns
  that executor's tasks.
"""
