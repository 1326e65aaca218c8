"""Batch jobs.

Each job takes a Spark session and a source (the input table directory or a `Tables` object) and
returns a DataFrame. Jobs that write output also accept the keyword arguments of
`pricetide.plans.run.Run.open`.
"""
