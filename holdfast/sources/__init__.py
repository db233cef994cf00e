"""Readers for raw inputs and storage for job output tables."""
