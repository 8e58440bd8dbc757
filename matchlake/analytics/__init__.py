"""Reports, ratings and models computed from the warehouse tables."""
