"""Feature encoding, model training with MLlib, and model selection."""
