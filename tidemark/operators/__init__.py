"""DataFrame-to-DataFrame building blocks: projections, change events, table state, histories, quality checks, range planning and hot-key-safe running aggregates."""
