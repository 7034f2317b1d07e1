"""Readers for the report store and its raw inputs."""
