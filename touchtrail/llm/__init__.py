"""Text preprocessing for language model training: filtering, deduplication, scoring, formatting and tokenization.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise, every operator

- treats null text as an empty string, and never truncates its input text;
- returns one row per input row, even with duplicate or null IDs, and no rows for empty input;
- either keeps all input columns, overwriting any named like its outputs, or returns `doc_id` and its outputs.

Operators that compare documents checkpoint intermediate tables under `spark.checkpoint.dir`, so they trigger jobs
eagerly and tolerate executor loss. Nothing outside this package imports it.
"""
