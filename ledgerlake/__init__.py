"""ledgerlake: contract-driven validation and publishing of CSV drops on Spark.

Raw files land, pass a file gate, are loaded into all-string Bronze tables,
validated row by row into typed Silver tables (with quarantine and audit),
and published as Gold dimensions and facts for Spark SQL.
"""
