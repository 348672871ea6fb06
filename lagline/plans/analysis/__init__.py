"""Exploratory analysis of observed delays: weather joins, samples, splits, profiles and breakdowns."""
