"""Relational building blocks the reports and jobs are made of."""
