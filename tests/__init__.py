import os

# Starting Spark forks this process, after which multithreaded OpenBLAS solvers can deadlock.
os.environ["OPENBLAS_NUM_THREADS"] = "1"
