"""DataFrame -> DataFrame operators: aggregation, ranking, scoring, selection."""
