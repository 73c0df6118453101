"""Outage classifiers, either trained with MLlib or loaded from a table of pretrained trees."""
