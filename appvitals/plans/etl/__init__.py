"""The daily load and the tables that it maintains."""
