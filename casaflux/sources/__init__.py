"""Readers for stored responses, region lists and the business tables."""
