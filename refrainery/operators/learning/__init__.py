"""Machine learning models trained on lyrics and credits."""
