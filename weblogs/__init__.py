"""Web-server log analytics and suspicious-request classification on Spark."""
