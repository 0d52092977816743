"""Structured Streaming jobs that keep the validated log, the cleaned events, the
session facts and hourly step counts current as the event log arrives."""
