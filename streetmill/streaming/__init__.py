"""Structured Streaming jobs for the edit feed and incoming extracts."""
