"""NumPy kernels that run on a single Arrow batch. Spark handles all partitioning, joining and grouping."""
