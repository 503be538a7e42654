"""Loads that add banks, branches, payers, their metadata and client links to the directory."""
