"""Data cleaning and report tables for a catalogue of movies and TV shows."""
