"""Predictive models for customer spend and campaign response."""
