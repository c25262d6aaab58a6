"""DataFrame-to-DataFrame building blocks: star-schema models, reports, checks, history and sketches."""
