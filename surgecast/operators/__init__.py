"""DataFrame operators: ingestion, grid, temporal, spatial, labels, statistics, models."""
