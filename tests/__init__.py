import os

# Spark already uses every core, so extra BLAS threads would only add contention.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
