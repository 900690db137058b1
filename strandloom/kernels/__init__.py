"""NumPy kernels that run inside Spark tasks, on one Arrow batch or one size-bounded shard at a time."""
