"""A vehicle-recall data warehouse built from Spark jobs. See the README for an overview."""
