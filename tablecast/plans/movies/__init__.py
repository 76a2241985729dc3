"""Movie ratings: the user-item matrix, user similarity, recommendations and evaluation."""
