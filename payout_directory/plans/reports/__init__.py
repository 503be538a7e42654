"""Directory reports for users and downstream systems."""
