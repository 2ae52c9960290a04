"""Model training and inference on Spark."""
