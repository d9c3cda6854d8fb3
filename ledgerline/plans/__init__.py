"""Plans of the billing analytics library."""
