"""Schema definitions, input readers and output tables."""
