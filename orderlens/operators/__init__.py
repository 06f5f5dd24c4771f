"""DataFrame-to-DataFrame operators: cleaning, features, star schema, analytics, models."""
