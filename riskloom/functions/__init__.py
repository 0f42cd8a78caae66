"""Row-level expressions for value validation, lending policy, CSV parsing and JSON response parsing."""
