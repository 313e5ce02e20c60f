"""The daily job: load the CSV files, stage them and build the marts."""
