"""Machine learning models based on graph proximity."""
