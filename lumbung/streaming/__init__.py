"""Structured Streaming jobs over arriving grades and enrolments."""
