"""The star schema and its marts, as pure DataFrame transformations."""
