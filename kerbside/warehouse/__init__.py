"""Build one agency's star schema and stop frequency mart from the raw tables."""
