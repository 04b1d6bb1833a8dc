"""Readers: message topics, files and databases."""
