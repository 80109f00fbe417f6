"""DataFrame operators: flattening, search, statistics, rollups, time series."""
