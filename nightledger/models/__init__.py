"""Feature encoding, model fitting and validation on Spark MLlib, plus smaller statistical models."""
