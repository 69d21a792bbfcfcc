"""Reports on trip data quality and the impact of cleaning."""
