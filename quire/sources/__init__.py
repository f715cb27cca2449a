"""Reading the exports and keeping the processed, baseline and warehouse tables."""
