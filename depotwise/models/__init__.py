"""Planning models, trained and scored in Spark and evaluated on a time-based holdout set."""
