"""Plans: the star, reports, warehouse loads and ready-to-run jobs."""
