"""Shared test utilities. All people, addresses and shops in these modules are fictional."""
