"""The warehouse pipeline: staging loads, the star schema and the dashboard that reads it."""
