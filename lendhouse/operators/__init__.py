"""DataFrame operators: data quality, history, marts, analytics, synthesis."""
