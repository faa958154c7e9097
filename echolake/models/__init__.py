"""Model training and scoring on measurement data."""
