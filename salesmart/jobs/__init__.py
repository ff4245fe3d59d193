"""Command-line entry points for scheduled and manually triggered jobs."""
