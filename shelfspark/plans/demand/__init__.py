"""Logit and nested logit demand, elasticities and flavor policies."""
