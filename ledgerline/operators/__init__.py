"""Operators of the billing analytics library."""
