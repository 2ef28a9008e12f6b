"""Change tracking: merges, SCD Type 2 histories, snapshots and point-in-time lookups."""
