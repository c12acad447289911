"""Profile, validate and analyse large tables of raw incident records on Spark.

The package reads a city's complaint export as raw text, tags and validates
every cell, audits dates against each other, counts incidents by time,
offence, borough and place, smooths and correlates the resulting series with
outside indicators, and finds spatial hotspots and densities. Every job is a
DataFrame plan: Spark scans, filters, aggregates and shuffles the work.
"""
