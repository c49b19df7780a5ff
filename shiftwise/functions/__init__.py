"""Column expressions and small array helpers that hold no state and start no job."""
