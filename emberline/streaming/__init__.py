"""Structured Streaming jobs with durable state and exactly-once sinks."""
