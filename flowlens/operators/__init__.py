"""DataFrame -> DataFrame operators, each a distributed Spark job."""
