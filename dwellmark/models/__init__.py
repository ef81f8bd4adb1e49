"""Predictive models trained and scored on the event log."""
