"""NumPy kernels that process one bounded block of points inside a Spark task."""
