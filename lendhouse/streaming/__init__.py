"""Structured Streaming jobs over the feeds: dedupe, staging, upserts, history, counts, marts."""
