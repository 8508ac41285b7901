"""Vectorised steps that a task applies to one bounded chunk of its rows."""
