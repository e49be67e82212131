"""Search services and batch analyses composed from the operators."""
