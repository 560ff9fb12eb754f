"""DataFrame operators: perimeters, cleaning, KPIs, quality checks, privacy,
ordering, profiling and classification."""
