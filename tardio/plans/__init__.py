"""Composed jobs: the mailing run and one runnable job per report or audit."""
