"""Analysis of variance, co-clustering, word vectors and activity classification on Spark."""

__version__ = "0.1.0"
