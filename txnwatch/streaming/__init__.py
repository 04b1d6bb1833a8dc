"""Structured Streaming writers and stream jobs."""
