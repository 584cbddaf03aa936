"""Card-payment fraud features, models and monitoring on Apache Spark."""
