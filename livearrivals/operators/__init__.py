"""DataFrame -> DataFrame steps of the arrivals system."""
