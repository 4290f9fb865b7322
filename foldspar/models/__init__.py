"""Learners, cross-validation and the modelling utilities built on them."""
