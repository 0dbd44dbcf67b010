"""One function per report, each taking ``(spark, folder)``, with SQL statements of the same results."""
