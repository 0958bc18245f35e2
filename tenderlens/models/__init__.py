"""Models trained on award data. Training is distributed and deterministic."""
