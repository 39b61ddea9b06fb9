"""Structured Streaming jobs that keep ratings, means and graphs current."""
