"""Readers and writers for sample tables, CSV files, saved models and result tables."""
