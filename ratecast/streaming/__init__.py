"""Structured Streaming jobs: keyed upserts, running counts and scoring of arriving pairs."""
