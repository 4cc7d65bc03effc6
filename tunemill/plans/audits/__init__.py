"""Data quality audits of the pipeline's inputs: which rows are dropped, why, and join behaviour."""
