"""Jobs and request answers composed from the operators."""
