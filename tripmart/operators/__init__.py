"""DataFrame operators: cleaning, modelling, profiling, quality checks and reports."""
