"""Loan approval: labels, feature preparation, class balancing, classifiers and evaluation."""
