"""Storage for job output: shared scratch space and fault-tolerant tables."""
