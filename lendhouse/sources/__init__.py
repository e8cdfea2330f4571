"""Readers of the source feeds and the published warehouse tables."""
