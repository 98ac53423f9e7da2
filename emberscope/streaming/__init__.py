"""Structured Streaming versions of the incident resolution job."""
