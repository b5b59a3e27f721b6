"""Jobs: the telemetry-specific compositions of the generic operators.

Each job function takes ``(spark, folder, ...)``, reads the tables it needs from
``folder`` and returns a lazy DataFrame; writers that persist results take the
output location as an argument.
"""
