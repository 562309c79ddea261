"""Machine learning models trained on view events. Training and scoring both run on the cluster."""
