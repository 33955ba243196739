"""Loan domain logic: file schemas and business rules for features, labels, histories and scores."""
