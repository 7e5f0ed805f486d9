"""The telecom jobs: landing, bronze, silver, gold, ad-hoc, fraud and churn."""
