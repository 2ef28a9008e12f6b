"""Individual steps of the warehouse pipeline, exposed as standalone queries.

Use these to debug a dashboard metric by running a single step against the catalogue, without
its upstream or downstream steps.
"""
