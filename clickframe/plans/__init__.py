"""Declarative cleaning plans: validated against a schema, fitted on training data and applied to any table."""
