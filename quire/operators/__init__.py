"""DataFrame -> DataFrame operators of the sales pipeline."""
