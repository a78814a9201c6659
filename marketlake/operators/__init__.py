"""DataFrame-to-DataFrame transforms: gates, Gold modelling, warehouse merges and dashboard sheets."""
