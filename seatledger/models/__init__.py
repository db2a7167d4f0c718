"""Models trained on usage and survey data. All passes over the data run in Spark."""
