"""Derived tables and reports as pure DataFrame functions; reading and writing stay outside."""
