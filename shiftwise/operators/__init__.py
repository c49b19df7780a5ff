"""Distributed operators for profiling, alignment, selection, reduction, classification and metrics."""
