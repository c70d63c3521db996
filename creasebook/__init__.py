"""Ball-by-ball Twenty20 cricket analytics and auction planning on Apache Spark."""

__version__ = "0.1.0"
