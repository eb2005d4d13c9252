"""Structured Streaming forms of the jobs: folder and topic ingestion,
the resumable self-trade alert job, the order / confirmation changelog with
idle-state expiry, and early window results."""
