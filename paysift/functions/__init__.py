"""Column expressions and small NumPy kernels. Nothing here triggers a Spark job."""
