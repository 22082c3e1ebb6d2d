"""Batch jobs that load, merge, rebuild, govern, publish and maintain stored tables."""
