"""DataFrame-to-DataFrame operators: events, sessions, enrichment, store upkeep."""
