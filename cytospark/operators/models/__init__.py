"""Classification and clustering models, trained on the full dataset with Spark jobs."""
