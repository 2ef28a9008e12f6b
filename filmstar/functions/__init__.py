"""Column expressions shared by the jobs: bands, calendar attributes, exact means and text."""
