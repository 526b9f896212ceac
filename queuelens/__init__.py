"""Contact-centre reporting on Spark.

Turns archived report exports (call volume, agent handling time, agent and
queue satisfaction surveys) and service-ticket exports into keyed daily fact
tables, indicators and audits, as DataFrame jobs.
"""
