"""Functions of the billing analytics library."""
