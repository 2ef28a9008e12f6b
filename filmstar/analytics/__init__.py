"""Analytics reports over deduplicated films and people."""
