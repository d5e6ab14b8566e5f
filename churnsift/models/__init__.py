"""Statistical models trained and scored on the cleaned tables with Spark."""
