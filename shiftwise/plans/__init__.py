"""End-to-end jobs that compose the operators: training, scoring, validation, search and profiling."""
