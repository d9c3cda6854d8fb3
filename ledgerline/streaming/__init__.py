"""Streaming of the billing analytics library."""
