"""Spend analysis: encounter and patient models, six reports, headline findings and spend trends."""
