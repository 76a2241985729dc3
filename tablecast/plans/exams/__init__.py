"""Exam results: regression of exam score on study hours."""
