"""Relational building blocks shared by the derived tables and reports."""
