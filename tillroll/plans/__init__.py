"""Plans: the warehouse, the report jobs and every analysis over a folder of source tables."""
