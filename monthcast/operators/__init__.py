"""DataFrame operators: cleaning, quality checks, validation, features, requests and models."""
