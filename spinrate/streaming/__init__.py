"""Structured Streaming jobs over the listening-event feed and the daily facts."""
