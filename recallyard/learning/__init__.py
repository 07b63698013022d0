"""Spark MLlib models trained on historical repairs and enrolments to score later ones."""
