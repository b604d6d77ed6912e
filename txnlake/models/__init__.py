"""Statistical models of customers, arrivals and volume."""
