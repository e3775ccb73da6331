"""Structured Streaming versions of the linkage, hold and scorecard jobs."""
