"""Readers for the input tables and raw formats, and the stored tables that jobs write."""
