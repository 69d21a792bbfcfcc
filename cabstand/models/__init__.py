"""Fare, duration and tip models: dataset, scoring, fitting, registry and monitoring."""
