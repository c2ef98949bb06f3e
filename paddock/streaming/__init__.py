"""Structured Streaming feeds over landing lap and results files."""
