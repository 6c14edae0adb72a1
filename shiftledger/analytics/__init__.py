"""Additional plant analytics built on the same tables as the shift report."""
