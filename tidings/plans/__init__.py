"""Named jobs: each takes ``(spark, folder)``, reads the tables in ``folder`` and returns a DataFrame."""
