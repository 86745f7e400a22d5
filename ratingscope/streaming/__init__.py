"""Streaming jobs: dump files as they land, and rating-form submissions as a live stream."""
