"""Structured Streaming jobs that keep the silver tables current as raw files land."""
