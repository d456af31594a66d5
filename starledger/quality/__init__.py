"""Data quality: constraints, reconciliations and the reports that gate a release."""
