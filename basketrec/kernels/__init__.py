"""NumPy kernels that each process one tile of bounded size. Spark partitions the data and combines the results."""
