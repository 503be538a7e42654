"""Jobs that validate, flatten and track changes in landed partner responses."""
