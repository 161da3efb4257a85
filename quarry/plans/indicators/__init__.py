"""Development indicators from a paged JSON service: countries, catalog, observations, relationships."""
