"""Restartable batch jobs that write tables to an output directory."""
