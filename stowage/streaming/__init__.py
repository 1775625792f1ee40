"""Structured Streaming jobs: yearly activity kept current from a payment
stream, replay-safe per micro-batch and resumable from its checkpoint."""
