"""Feature encoding, tree ensembles and hyperparameter search."""
