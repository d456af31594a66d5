"""End-to-end jobs that produce multiple outputs and are intended to be run by a scheduler."""
