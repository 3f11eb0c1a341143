"""File outputs of the processed dataset: CSV, GeoJSON and JSON metadata."""
