"""Readers and writers: the review log, raw comma-separated lines, outputs."""
