"""NumPy kernels that run on executors, processing one file or block of vectors at a time."""
