"""Library tests. All rows they create are synthetic."""
