"""Composite jobs built from the operators, and one job per named query that
reads its tables from a table folder."""
