"""Models for missing value imputation and anomaly detection."""
