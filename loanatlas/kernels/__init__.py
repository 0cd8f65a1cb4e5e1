"""NumPy and Arrow kernels that run inside tasks, on inputs whose size is bounded by Spark."""
