"""Statistical models of parcels, tracts and access."""
