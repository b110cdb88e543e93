"""Cleaning, normalisation and reporting for the track catalog."""
