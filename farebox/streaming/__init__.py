"""Structured Streaming jobs: publish, decode, sessionize and sink trip messages."""
