"""Operators: fact rows and checks, classification, daily reports, prices, timelines, distributions."""
