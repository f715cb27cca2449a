"""Structured Streaming forms of the cleaning, the summaries and the operational merge."""
