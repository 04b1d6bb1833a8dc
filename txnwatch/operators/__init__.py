"""DataFrame operators: cleaning, statistics, features, models and search."""
