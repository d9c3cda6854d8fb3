"""Sources of the billing analytics library."""
