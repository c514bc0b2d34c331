"""Model training and evaluation: churn classifiers, least squares and lifetime-value distributions."""
