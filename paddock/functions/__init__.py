"""Column-level functions: parsing, null markers, dates and scores."""
