"""Structured Streaming jobs that keep cohort tables current as new files land."""
