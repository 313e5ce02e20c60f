-- Neither compression nor line endings change what a file holds.
-- uses: load_raw_customers
FROM load_raw_customers
