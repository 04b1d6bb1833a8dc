"""txnwatch: anomaly detection for payment transactions on Apache Spark.

Transactions arrive as JSON messages on a topic, as CSV uploads or as a
training file.  The package parses and cleans them, trains least-squares,
k-means and autoencoder models with Spark ML, scores tables and streams with
the saved models, stores the flagged rows, and answers dashboard questions
over the stored rows with Spark SQL.

Every function takes and returns DataFrames; nothing here sets the master or
the session configuration, which belong to the caller.
"""

__version__ = "0.1.0"
