"""Structured Streaming jobs: running profiles and landing-folder ingest with restartable state."""
