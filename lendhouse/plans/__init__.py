"""The lending warehouse: rules per feed, derived stores, loads and query entry points."""
