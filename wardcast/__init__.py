"""Hospital length-of-stay analytics on Spark: cleaning, capacity reports, training, scoring and explanations."""

__version__ = "0.1.0"
