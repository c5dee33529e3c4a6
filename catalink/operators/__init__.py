"""DataFrame -> DataFrame operators of the catalogue, grouped by layer."""
