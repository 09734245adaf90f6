"""DataFrame-to-DataFrame operators: each takes and returns DataFrames and
starts no job by itself, so batch and streaming callers share them."""
