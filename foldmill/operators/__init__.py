"""DataFrame operators for profiling, cleaning, projecting, splitting and scoring."""
