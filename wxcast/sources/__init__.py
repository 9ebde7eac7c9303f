"""Readers, parsers and writers for the workload's tables and raw inputs."""
