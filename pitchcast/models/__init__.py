"""Training, tuning, persistence and scoring of tree ensembles."""
