"""Sales dashboard queries over the star schema."""
