"""Stateless, general-purpose DataFrame operators shared by batch and streaming jobs."""
