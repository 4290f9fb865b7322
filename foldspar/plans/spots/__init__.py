"""Tissue slide spots with pixel data and abundances of 35 cell types."""
