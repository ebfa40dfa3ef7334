"""Business rules for the warehouse layers, implemented as pure DataFrame transformations."""
