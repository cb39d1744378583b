"""Readers and parsers for the landed inputs."""
