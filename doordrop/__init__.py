"""Score, rank and measure direct-mail carrier routes on Spark, for many uploads at once."""

__version__ = "0.1.0"
