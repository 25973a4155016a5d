"""Column-level building blocks: every function here returns a pyspark Column."""
